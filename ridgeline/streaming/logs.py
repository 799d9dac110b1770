"""Log files as streams: landing records as files arrive, and five-minute activity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions import documents as J
from ridgeline.plans import logs as P
from ridgeline.recovery.store import Change, TableStore
from ridgeline.sources import logs as L
from ridgeline.sources.files import in_read_order, stream_landed_text, with_line_numbers
from ridgeline.sources.tables import settled
from ridgeline.streaming.sink import exactly_once, run_available

LOG_LINE_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                                T.StructField("line_number", T.LongType()),
                                T.StructField("body", T.StringType())])
WINDOW_TABLE = "log_activity_5min"
ARRIVED_TABLE = "arrived_log_lines"


def log_line_stream(spark: SparkSession, inbox: str, files_per_batch: int = 1000) -> DataFrame:
    """Arriving Parquet files of log lines; each file holds whole log files."""
    return (spark.readStream.schema(LOG_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(inbox))


def ingest_logs(spark: SparkSession, inbox: str, root: str, checkpoint: str, files_per_batch: int = 1000):
    """Land the records of every log file, plain or compressed, that arrives under ``inbox``.

    Log files are many and small, so a batch of the stream only stores their
    lines.  All that has arrived is then landed in one load, whose commit also
    empties the table of arrived lines.  Files with errors are skipped whole.
    A stopped stream goes on from its checkpoint and lands no file twice.
    """
    def write(store: TableStore, batch: DataFrame, label: str) -> None:
        store.append(ARRIVED_TABLE, in_read_order(batch), label)
    query = run_available(stream_landed_text(spark, inbox, files_per_batch), checkpoint, exactly_once(spark, root, "log_ingest", write))
    land_arrived(TableStore(spark, root, user_name="stream:log_ingest"))
    return query


def land_arrived(store: TableStore) -> None:
    """Land the log lines that have arrived since the last landing, if any."""
    if not store.parts_of(ARRIVED_TABLE):
        return
    arrived = store.read(ARRIVED_TABLE)
    bodies = settled(L.file_bodies(with_line_numbers(arrived)), "arrived-log-bodies")
    P.land_into(store, bodies, also=lambda landed: [Change(ARRIVED_TABLE, arrived.schema)])


def activity_counts(lines: DataFrame) -> DataFrame:
    """Records per site and five-minute window of record time (streaming or batch)."""
    recs = L.records(lines)
    ts = J.get("rec", "$.ts", "timestamp_ntz")
    return (recs.select(ts.alias("ts"), J.get("rec", "$.site").alias("site"))
                .groupBy(F.window("ts", "5 minutes").start.alias("window_start"), "site")
                .agg(F.count(F.lit(1)).alias("records")))


def add_totals(store: TableStore, table: str, totals: DataFrame, label: str) -> None:
    """Append the running totals that a batch changed; ``latest_totals`` reads them.

    Rows stored before stay as they are, so a batch writes what it changed
    and no more.  Each batch has a higher ``version`` than those before it.
    """
    store.append(table, totals.withColumn("version", F.lit(len(store.statements())).cast("bigint")), label)


def latest_totals(store: TableStore, table: str, keys: list[str]) -> DataFrame:
    """The newest totals of every key."""
    rows = store.read(table)
    values = [c for c in rows.columns if c not in (*keys, "version")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("newest"))
    return newest.select(*keys, "newest.*")


def read_activity(store: TableStore) -> DataFrame:
    """Records per site and five-minute window."""
    return latest_totals(store, WINDOW_TABLE, ["window_start", "site"])


def activity_windows(spark: SparkSession, inbox: str, root: str, checkpoint: str, files_per_batch: int = 1000,
                     watermark: str | None = None):
    """Keep per-site five-minute record counts current as log files arrive.

    Without a watermark every window stays open, so records arriving hours
    late still count; the state holds one row per window and site.  Passing
    a watermark bounds that state at the cost of dropping records later
    than it.
    """
    stream = log_line_stream(spark, inbox, files_per_batch)
    recs = L.records(stream)
    ts = J.get("rec", "$.ts", "timestamp_ntz")
    events = recs.select(ts.alias("ts"), J.get("rec", "$.site").alias("site"))
    if watermark:
        events = events.withWatermark("ts", watermark)
    counts = (events.groupBy(F.window("ts", "5 minutes").alias("w"), "site")
                    .agg(F.count(F.lit(1)).alias("records"))
                    .select(F.col("w.start").alias("window_start"), "site", "records"))

    def write(store: TableStore, batch: DataFrame, label: str) -> None:
        add_totals(store, WINDOW_TABLE, batch, label)
    handler = exactly_once(spark, root, "log_activity", write)
    writer = (counts.writeStream.outputMode("update").foreachBatch(handler)
                    .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    query = writer.start()
    query.awaitTermination()
    return query
