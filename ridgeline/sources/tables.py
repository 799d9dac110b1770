"""Reading the warehouse tables kept as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import run_dir, use_utc

TRIPS_COLUMNS = ["tripduration", "starttime", "stoptime", "start_station_id",
                 "end_station_id", "bikeid", "usertype", "birth_year", "gender",
                 "program_id"]

# Largest row count a dimension may have and still be shipped to every task.
DIMENSION_BROADCAST_ROWS = 2_000_000

# Session setting that deals raw lines to a number of tasks before they are parsed; unset by default.
LINES_PARTITIONS = "spark.ridgeline.lines.partitions"

# Every table of the warehouse folder.
TABLES = ["trips", "stations", "programs", "access_rules", "trip_lines", "weather_docs", "log_lines", "statement_history",
          "rider_trips"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the warehouse folder ``data_dir``."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


_ROW_COUNTS: dict[tuple, int] = {}


def row_count(df: DataFrame) -> int:
    """Rows in the files under ``df``, remembered per exact set of files.

    Parquet files are never rewritten in place, so the set of files names
    the data.  For a filtered or projected scan this is the count of its
    files, an upper bound, which only makes a broadcast decision more
    cautious.  A frame not backed by files is counted directly.
    """
    files = tuple(sorted(df.inputFiles()))
    if not files:
        return df.count()
    if files not in _ROW_COUNTS:
        _ROW_COUNTS[files] = df.sparkSession.read.parquet(*files).count()
    return _ROW_COUNTS[files]


def small_dimension(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``.

    The count of a Parquet dimension comes from file footers, so the check is
    cheap, and it is remembered per set of files.  Above the bound the join
    falls back to a shuffle join, where adaptive execution still splits
    skewed keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def dimension_scan(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """``small_dimension`` for a plain table scan, using the remembered count."""
    return F.broadcast(df) if row_count(df) <= max_rows else df


def dimension(spark: SparkSession, data_dir: str, name: str,
              max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Read a dimension table, broadcast when its size is within bound."""
    return dimension_scan(read_table(spark, data_dir, name), max_rows)


def read_lines_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of raw text lines (trip files, weather documents, log lines).

    Parsing is CPU-bound and takes one task per scan split.  Where few large
    row groups leave cores idle, set ``spark.ridgeline.lines.partitions``: the
    lines are then dealt to that many tasks, sorted within each so that ids
    derived from row position are the same when a task is run again.
    """
    lines = read_table(spark, data_dir, name)
    tasks = spark.conf.get(LINES_PARTITIONS, None)
    if not tasks:
        return lines
    place = ["file_path", "line_number"]
    return lines.repartition(int(tasks), *place).sortWithinPartitions(*place)


def settled(df: DataFrame, job: str) -> DataFrame:
    """Store a derived list and read it back.

    Joins then know its true size: a small list is broadcast and the large
    side stays where it is.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
