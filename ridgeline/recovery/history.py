"""Finding statements in a statement history and summarising it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_statement(history: DataFrame, scope_column: str, scope_value: str, n: int, pattern: str,
                   newest: bool = True) -> DataFrame:
    """Zero or one statement: among the scope's ``n`` latest, the newest or oldest matching ``pattern``.

    ``pattern`` is a case-sensitive LIKE pattern in which only ``%`` and ``_`` are special.  The scope filter reaches the
    scan and the latest ``n`` come from a bounded top-n, not a full sort.
    """
    recent = (history.where(F.col(scope_column) == scope_value)
                     .orderBy(F.col("start_time").desc(), F.col("query_id").desc()).limit(n))
    matches = recent.where(F.col("query_text").like(pattern.replace("\\", "\\\\")))
    order = F.col("start_time").desc() if newest else F.col("start_time").asc()
    return matches.orderBy(order, F.col("query_id").asc()).limit(1).select("query_id", "start_time", "query_text")


def change_counts(history: DataFrame) -> DataFrame:
    """Statements and last change per table and statement kind (first word, lower case)."""
    kind = F.lower(F.regexp_extract(F.col("query_text"), r"^\s*(\S+)", 1))
    return (history.where(F.col("table_name").isNotNull())
                   .groupBy("table_name", kind.alias("kind"))
                   .agg(F.count(F.lit(1)).alias("statements"), F.max("start_time").alias("last_change")))


CHANGE_HISTORY_LOOKUP_SQL = """
SELECT query_id, start_time, query_text FROM (
  SELECT * FROM statement_history WHERE user_name = 'LOADER_SVC'
  ORDER BY start_time DESC, query_id DESC LIMIT 100)
WHERE query_text LIKE 'delete%'
ORDER BY start_time DESC, query_id ASC LIMIT 1
"""

TABLE_CHANGE_COUNTS_SQL = """
SELECT table_name, lower(regexp_extract(query_text, '^\\s*(\\S+)', 1)) AS kind,
       count(*) AS statements, max(start_time) AS last_change
FROM statement_history WHERE table_name IS NOT NULL GROUP BY 1, 2
"""
