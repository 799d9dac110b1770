"""A stored per-session summary refreshed from newly landed log records.

Each refresh summarises only the staging parts not yet counted and appends
the result, so nothing stored before is rewritten; reading puts the first
time, last time and number of queries of each session together.  The parts
counted are recorded in the same commit, so a retried refresh counts nothing
twice.  If a counted part has left the staging table (rows deleted or
rewritten), the summary starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.plans.logs import STAGING_TABLE, query_facts, summarise_sessions, with_duration
from ridgeline.recovery.store import Change, TableStore, rows_frame

SUMMARY_TABLE = "session_summary"
COUNTED_TABLE = "session_summary_counted"


def refresh_sessions(store: TableStore, staging: str = STAGING_TABLE) -> str | None:
    """Bring the stored summary up to date with the staging table; None when already current."""
    current = store.parts_of(staging)
    counted = {r.part for r in store.read(COUNTED_TABLE).collect()} if store.exists(COUNTED_TABLE) else set()
    full = not counted <= set(current) or not store.exists(SUMMARY_TABLE)
    todo = current if full else [p for p in current if p not in counted]
    if not todo and not full:
        return None
    summary = summarise_sessions(query_facts(store.read_parts(todo, store.schema_of(staging))))
    parts = rows_frame(store.spark, T.StructType([T.StructField("part", T.StringType())]), [(p,) for p in todo])
    changes = []
    for name, df in ((SUMMARY_TABLE, summary), (COUNTED_TABLE, parts)):
        written = [store.write_part(name, df)]
        changes.append(Change(name, df.schema, written) if full else store.adding(name, written, df.schema))
    return store.commit(f"refresh {SUMMARY_TABLE} ({'full' if full else 'incremental'})", changes)


def read_sessions(store: TableStore) -> DataFrame:
    """The stored summary; add duration with ``ridgeline.plans.logs.with_duration`` when needed."""
    return store.read(SUMMARY_TABLE).groupBy("user", "session").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("queries").cast("bigint").alias("queries"))


__all__ = ["refresh_sessions", "read_sessions", "with_duration"]
