"""Raw landed files: lines with their place, JSON-lines output and stage listings.

Spark picks the codec from the file extension, so plain and gzip files are
read alike.  Gzip files are not splittable and are read by one task each.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.sources.tables import settled

#: Tasks that look up files at most, and the bytes that opening a file counts for when files are dealt to tasks.
MANY_FILES = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "200", "spark.sql.files.openCostInBytes": "256k"}


@contextmanager
def for_many_files(spark: SparkSession) -> Iterator[None]:
    """Read landed files in tasks of many small files each.

    By default Spark starts a task for every path that it looks up, and one
    for every few files that it reads.  Both settings hold only inside, so the
    files must be opened and read there.
    """
    before = {key: spark.conf.get(key, None) for key in MANY_FILES}
    try:
        for key, value in MANY_FILES.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _under(root: str) -> Column:
    """The file's path below ``root``, so that it stays the same when the landing folder moves."""
    path, start = F.col("_metadata.file_path"), root.rstrip("/") + "/"
    return F.substr(path, F.locate(start, path) + F.lit(len(start)))


def _modified() -> Column:
    return F.col("_metadata.file_modification_time").cast("timestamp_ntz")


def write_json_lines(df: DataFrame, path: str, files: int, column: str) -> None:
    """Write one JSON text per line into at most ``files`` gzip files, in parallel."""
    (df.select(F.col(column).alias("value")).repartition(files)
       .write.option("compression", "gzip").text(path))


def list_landings(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Every file in ``folder`` of ``root`` as a landing: ``path``, and its key ``file_path``, ``size`` and ``file_modified``.

    The binary-file source only opens a file when its content is selected,
    so listing reads no data.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/{folder}")
                 .select("path", _under(root).alias("file_path"), F.col("length").alias("size"), _modified().alias("file_modified")))


def _landed_text(reader, paths: str | list[str], root: str, line_end: str = "\n") -> DataFrame:
    """Lines of text files with their file and the block they were read in."""
    return (reader.option("recursiveFileLookup", "true").option("lineSep", line_end).text(paths)
                  .select(_under(root).alias("file_path"), _modified().alias("file_modified"),
                          F.col("_metadata.file_block_start").alias("block"), F.rtrim("value", F.lit("\r")).alias("line")))


def in_read_order(text: DataFrame) -> DataFrame:
    """Landed text with an ``id`` that rises along each block; store it before ``with_line_numbers`` counts the lines."""
    return text.withColumn("id", F.monotonically_increasing_id())


def with_line_numbers(read: DataFrame) -> DataFrame:
    """Stored text ``in_read_order`` as (file_path, file_modified, line_number, line) rows.

    The lines of each block of a file are numbered where they were read, and
    the lines of its earlier blocks are added, so a large file is numbered by
    as many tasks as read it.
    """
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = read.groupBy("file_path", "block").agg(F.min("id").alias("first"), F.count("*").alias("lines")).select(
        "file_path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return read.join(blocks, ["file_path", "block"]).select(
        "file_path", "file_modified", (F.col("id") + F.col("shift")).alias("line_number"), "line")


def read_landed_lines(spark: SparkSession, paths: str | list[str], root: str, line_end: str = "\n") -> DataFrame:
    """Landed text files as (file_path, file_modified, line_number, line) rows.

    ``file_path`` is relative to ``root`` and ``file_modified`` is the file's
    modification time as wall-clock UTC.  Only ``line_end`` ends a line; a
    carriage return before it is dropped.
    """
    with for_many_files(spark):
        read = settled(in_read_order(_landed_text(spark.read, paths, root, line_end)), "landed-lines")
    return with_line_numbers(read)


def stream_landed_text(spark: SparkSession, inbox: str, files_per_batch: int) -> DataFrame:
    """Text files as they arrive under ``inbox``; store each batch ``in_read_order`` for ``with_line_numbers``.

    A file's lines always come in one batch, so files can be judged whole.
    """
    return _landed_text(spark.readStream.option("maxFilesPerTrigger", files_per_batch), inbox, inbox)
