"""Trip files as a stream: hourly counts kept current as landings arrive, late ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.temporal import hour_of
from ridgeline.recovery.store import TableStore
from ridgeline.sources.trip_csv import parse_lines
from ridgeline.streaming.logs import add_totals, latest_totals
from ridgeline.streaming.sink import exactly_once

TRIP_LINE_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                                 T.StructField("file_modified", T.TimestampNTZType()),
                                 T.StructField("line_number", T.LongType()),
                                 T.StructField("line", T.StringType())])
HOURLY_TABLE = "trips_hourly"


def hourly_totals(lines: DataFrame) -> DataFrame:
    """Per hour of start time: trips and the sum and count of durations of accepted lines."""
    accepted = parse_lines(lines).where(F.col("accepted"))
    return accepted.groupBy(hour_of("starttime").alias("hour")).agg(
        F.count(F.lit(1)).alias("num_trips"), F.sum("tripduration").alias("duration_sum"),
        F.count("tripduration").alias("duration_n"))


def trips_hourly_stream(spark: SparkSession, inbox: str, root: str, checkpoint: str, files_per_batch: int = 1000):
    """Keep the stored hourly table current as trip files arrive.

    The running totals live in the stream's state, one row per hour of
    history; each micro-batch appends the hours it changed.  No watermark is
    set, so a file landing weeks late still updates its hours.  Lines are
    dealt to all tasks before they are parsed, however few files bring them.
    """
    stream = (spark.readStream.schema(TRIP_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                   .parquet(inbox))

    def write(store: TableStore, batch: DataFrame, label: str) -> None:
        add_totals(store, HOURLY_TABLE, batch, label)
    handler = exactly_once(spark, root, "trips_hourly", write)
    query = (hourly_totals(stream.repartition("file_path", "line_number")).writeStream.outputMode("update").foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_hourly(store: TableStore) -> DataFrame:
    """The stored hourly table with mean minutes."""
    return latest_totals(store, HOURLY_TABLE, ["hour"]).select(
        "hour", "num_trips", (F.col("duration_sum") / F.col("duration_n") / 60).alias("avg_duration_mins"))
