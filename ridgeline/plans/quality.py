"""Checks run after loads: row counts, rule violations, duplicates and orphan keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.temporal import whole_seconds_between
from ridgeline.sources.tables import TRIPS_COLUMNS, dimension, read_table

STORED_TABLES = ["trips", "stations", "programs", "trip_lines", "weather_docs",
                 "log_lines", "statement_history"]


def table_row_counts(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Row count of each stored table, repeated rows and rows with NULLs included."""
    counts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
                                           .select(F.lit(t).alias("table_name"), "row_count")
              for t in (tables or STORED_TABLES)]
    return reduce(DataFrame.unionByName, counts)


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip row stored more than once, with its number of copies (NULL equals NULL)."""
    trips = read_table(spark, data_dir, "trips").select(*TRIPS_COLUMNS)
    return (trips.groupBy(*TRIPS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                 .where(F.col("copies") > 1))


DUPLICATE_TRIP_REPORT_SQL = """
SELECT tripduration, starttime, stoptime, start_station_id, end_station_id, bikeid, usertype,
       birth_year, gender, program_id, count(*) AS copies
FROM trips GROUP BY ALL HAVING count(*) > 1
"""


def orphan_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids used by trips but absent from stations, with start and end use counts."""
    trips = read_table(spark, data_dir, "trips")
    uses = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("s"), F.lit(1).alias("e")))).alias("u")
    ).select("u.*").where(F.col("station_id").isNotNull())
    known = dimension(spark, data_dir, "stations").select("station_id")
    orphans = uses.join(known, "station_id", "left_anti")
    return orphans.groupBy("station_id").agg(F.sum("s").cast("bigint").alias("as_start"),
                                             F.sum("e").cast("bigint").alias("as_end"))


ORPHAN_STATION_REPORT_SQL = """
SELECT station_id, CAST(sum(s) AS BIGINT) AS as_start, CAST(sum(e) AS BIGINT) AS as_end
FROM (SELECT start_station_id AS station_id, 1 AS s, 0 AS e FROM trips
      UNION ALL SELECT end_station_id, 0, 1 FROM trips)
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY 1
"""

TRIP_RULES = ["null_duration", "stop_before_start", "duration_mismatch", "unknown_start_station",
              "unknown_end_station", "missing_end_station", "unknown_program", "odd_birth_year",
              "odd_usertype", "repeated_row"]


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trips breaking each validity rule; every rule is listed, 0 when clean.

    Rule flags depend only on a row's columns, so one aggregation by all
    columns yields both the copy counts (for ``repeated_row``) and per-row
    flags; a final global sum weights each flag by its copy count.  The data
    is shuffled once.  An under-split scan is spread by a hash of all
    columns, which is also the partitioning the aggregation needs.
    """
    trips = read_table(spark, data_dir, "trips").select(*TRIPS_COLUMNS)
    st = dimension(spark, data_dir, "stations").select("station_id")
    pr = dimension(spark, data_dir, "programs").select("program_id")
    flagged = (trips
               .join(st.select(F.col("station_id").alias("ks"), F.lit(True).alias("start_known")),
                     F.col("start_station_id") == F.col("ks"), "left")
               .join(st.select(F.col("station_id").alias("ke"), F.lit(True).alias("end_known")),
                     F.col("end_station_id") == F.col("ke"), "left")
               .join(pr.select(F.col("program_id").alias("kp"), F.lit(True).alias("program_known")),
                     F.col("program_id") == F.col("kp"), "left"))
    rules = {
        "null_duration": F.col("tripduration").isNull(),
        "stop_before_start": F.col("stoptime") < F.col("starttime"),
        "duration_mismatch": F.col("tripduration").isNotNull()
        & (F.col("tripduration") != whole_seconds_between("starttime", "stoptime")),
        "unknown_start_station": F.col("start_station_id").isNotNull() & F.col("start_known").isNull(),
        "unknown_end_station": F.col("end_station_id").isNotNull() & F.col("end_known").isNull(),
        "missing_end_station": F.col("end_station_id").isNull(),
        "unknown_program": F.col("program_id").isNotNull() & F.col("program_known").isNull(),
        "odd_birth_year": F.col("birth_year") < 1900,
        "odd_usertype": F.col("usertype").isNotNull() & ~F.col("usertype").isin("Subscriber", "Customer"),
    }
    per_row = flagged.select(*TRIPS_COLUMNS, *[F.coalesce(cond, F.lit(False)).alias(name)
                                               for name, cond in rules.items()])
    groups = per_row.groupBy(*TRIPS_COLUMNS, *rules).agg(F.count(F.lit(1)).alias("n"))
    totals = groups.agg(*[F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in rules],
                        F.sum(F.col("n") - 1).alias("repeated_row"))
    totals = totals.select(*[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r) for r in TRIP_RULES])
    return totals.unpivot([], TRIP_RULES, "rule", "violations")


TRIP_QUALITY_REPORT_SQL = """
WITH t AS (SELECT * FROM trips),
r AS (
  SELECT 'null_duration' AS rule, count(*) FILTER (WHERE tripduration IS NULL) AS violations FROM t
  UNION ALL SELECT 'stop_before_start', count(*) FILTER (WHERE stoptime < starttime) FROM t
  UNION ALL SELECT 'duration_mismatch', count(*) FILTER (WHERE tripduration IS NOT NULL
      AND tripduration <> date_diff('second', starttime, stoptime)) FROM t
  UNION ALL SELECT 'unknown_start_station', count(*) FILTER (WHERE start_station_id IS NOT NULL
      AND start_station_id NOT IN (SELECT station_id FROM stations)) FROM t
  UNION ALL SELECT 'unknown_end_station', count(*) FILTER (WHERE end_station_id IS NOT NULL
      AND end_station_id NOT IN (SELECT station_id FROM stations)) FROM t
  UNION ALL SELECT 'missing_end_station', count(*) FILTER (WHERE end_station_id IS NULL) FROM t
  UNION ALL SELECT 'unknown_program', count(*) FILTER (WHERE program_id IS NOT NULL
      AND program_id NOT IN (SELECT program_id FROM programs)) FROM t
  UNION ALL SELECT 'odd_birth_year', count(*) FILTER (WHERE birth_year < 1900) FROM t
  UNION ALL SELECT 'odd_usertype', count(*) FILTER (WHERE usertype IS NOT NULL
      AND usertype NOT IN ('Subscriber', 'Customer')) FROM t
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)))
SELECT rule, CAST(violations AS BIGINT) AS violations FROM r
"""
