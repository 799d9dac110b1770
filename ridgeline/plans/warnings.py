"""Trips and the weather warnings in force while they were under way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.tables import read_table


def overlapping(trips: DataFrame, warnings: DataFrame) -> DataFrame:
    """Each trip with each warning that it shares a moment with, and the ``seconds`` they share.

    Trips last from ``starttime`` to ``stoptime``, both included, or for the
    moment ``starttime`` where they stop before they start; warnings end just
    before ``endtime``.  Both sides are listed under every day they touch and
    meet on the day on which the shared time begins, so a pair appears once and
    no task compares all trips with all warnings.
    """
    stop, one_day = F.greatest("starttime", "stoptime"), F.expr("interval 1 day")
    under_way = trips.select("bikeid", "starttime", "stoptime", "start_station_id", stop.alias("stop"),
                             F.explode(F.sequence(F.to_date("starttime"), F.to_date(stop), one_day)).alias("day"))
    in_force = warnings.where("endtime > starttime").select(
        "warning_id", "kind", "level", F.col("starttime").alias("begins"), F.col("endtime").alias("ends"),
        F.explode(F.sequence(F.to_date("starttime"), F.to_date("endtime"), one_day)).alias("day"))
    shared_from = F.greatest("starttime", "begins")
    return (under_way.join(in_force, "day")
            .where((F.col("begins") <= F.col("stop")) & (F.col("ends") > F.col("starttime")) & (F.to_date(shared_from) == F.col("day")))
            .select("warning_id", "kind", "level", "bikeid", "starttime", "stoptime", "start_station_id",
                    F.timestamp_diff("SECOND", shared_from, F.least("stop", "ends")).alias("seconds")))


def trips_under_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that were under way while a weather warning was in force, one row per trip and warning."""
    return overlapping(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "weather_warnings"))


TRIPS_UNDER_WARNINGS_SQL = """
SELECT w.warning_id, w.kind, w.level, t.bikeid, t.starttime, t.stoptime, t.start_station_id,
       date_sub('second', greatest(t.starttime, w.starttime), least(greatest(t.starttime, t.stoptime), w.endtime)) AS seconds
FROM trips t JOIN weather_warnings w
  ON w.endtime > w.starttime AND w.starttime <= greatest(t.starttime, t.stoptime) AND w.endtime > t.starttime
"""
