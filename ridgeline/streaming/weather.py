"""Weather files as a stream: each distinct document stored once, invalid ones quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.plans.weather import load_weather
from ridgeline.recovery.store import TableStore
from ridgeline.streaming.sink import exactly_once, run_available

DOC_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                           T.StructField("line_number", T.LongType()),
                           T.StructField("doc", T.StringType())])
WEATHER_TABLE = "weather"


def ingest_weather(spark: SparkSession, inbox: str, root: str, checkpoint: str, files_per_batch: int = 1000):
    """Store each distinct document text once, across all batches and restarts.

    Duplicates are dropped by the stream's own deduplication state, keyed by
    a digest of the text and kept in the checkpoint, so a document delivered
    again in a later file, or a file read again, adds nothing.
    """
    stream = (spark.readStream.schema(DOC_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                   .parquet(inbox).withColumn("digest", F.sha2("doc", 256)).dropDuplicates(["digest"]))

    def write(store: TableStore, batch: DataFrame, label: str) -> None:
        batch = batch.persist()
        try:
            load_weather(store, batch, WEATHER_TABLE, query_text=f"copy into {WEATHER_TABLE} from arriving files {label}")
        finally:
            batch.unpersist()
    handler = exactly_once(spark, root, "weather_ingest", write)
    return run_available(stream, checkpoint, handler)
