"""Trip reports over the star schema: trips with stations and programs.

Station and program dimensions are small and are broadcast after a size
check, so the fact table is never shuffled to join them.  Aggregates run as a
map-side partial aggregate followed by a shuffle of one row per key and task,
which keeps a hot station (one holds about a tenth of all trips) from
creating a straggler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.geo import haversine_km
from ridgeline.functions.temporal import (hour_of, month_abbr, period_bounds,
                                          weekday_abbr, within)
from ridgeline.operators.joins import join_dimension
from ridgeline.operators.ranking import top_k_ranked
from ridgeline.session import shared_dir
from ridgeline.sources.tables import DIMENSION_BROADCAST_ROWS, TRIPS_COLUMNS, dimension, read_table


def _stations(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Stations renamed for one role (start or end) of a role-playing join."""
    return _station_role(dimension(spark, data_dir, "stations"), role)


def _station_role(st: DataFrame, role: str) -> DataFrame:
    return st.select(
        F.col("station_id").alias(f"{role}_sid"),
        F.col("station_name").alias(f"{role}_station_name"),
        F.col("station_latitude").alias(f"{role}_station_latitude"),
        F.col("station_longitude").alias(f"{role}_station_longitude"))


def with_stations(spark: SparkSession, data_dir: str, trips: DataFrame, how: str,
                  max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Attach start and end station attributes by id (``inner`` or ``left``).

    Stations are broadcast when small; otherwise adaptive execution splits the
    partitions of stations that hold a large share of trips.
    """
    st = read_table(spark, data_dir, "stations")
    s, e = (_station_role(st, role) for role in ("start", "end"))
    with_start = join_dimension(trips, s, "start_station_id", "start_sid", how, max_rows)
    return join_dimension(with_start, e, "end_station_id", "end_sid", how, max_rows)


def _distance() -> F.Column:
    return haversine_km("start_station_latitude", "start_station_longitude",
                        "end_station_latitude", "end_station_longitude")


def _hourly(df: DataFrame) -> DataFrame:
    return (df.groupBy(hour_of("starttime").alias("hour"))
              .agg(F.count(F.lit(1)).alias("num_trips"),
                   (F.avg("tripduration") / 60).alias("avg_duration_mins"),
                   F.avg(_distance()).alias("avg_distance_km")))


def hourly_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count, mean minutes and mean km for trips from stations below 200.

    The id filter reaches the Parquet scan; unmatched start or end ids drop
    out through the inner joins.  Longest mean distance first, NULL last.
    """
    trips = read_table(spark, data_dir, "trips").where(F.col("start_station_id") < 200)
    joined = with_stations(spark, data_dir, trips, "inner")
    return _hourly(joined).orderBy(F.col("avg_distance_km").desc_nulls_last(), F.col("hour").asc())


HOURLY_TRIP_STATS_SQL = """
SELECT date_trunc('hour', t.starttime) AS hour,
       count(*) AS num_trips,
       avg(t.tripduration) / 60 AS avg_duration_mins,
       avg(2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END))) AS avg_distance_km
FROM (
  SELECT t.*, pow(sin(radians(es.station_latitude - ss.station_latitude) / 2), 2)
         + cos(radians(ss.station_latitude)) * cos(radians(es.station_latitude))
         * pow(sin(radians(es.station_longitude - ss.station_longitude) / 2), 2) AS a
  FROM trips t
  JOIN stations ss ON t.start_station_id = ss.station_id
  JOIN stations es ON t.end_station_id = es.station_id
  WHERE t.start_station_id < 200) t
GROUP BY 1
ORDER BY avg_distance_km DESC NULLS LAST, hour
"""


def trips_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the coordinates and names of both stations (NULL when unmatched)."""
    return with_stations(spark, data_dir, read_table(spark, data_dir, "trips"), "left")


def hourly_trip_stats_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly measures over every trip, stations matched or not, in time order."""
    return _hourly(trips_wide(spark, data_dir)).orderBy("hour")


HOURLY_TRIP_STATS_WIDE_SQL = """
SELECT date_trunc('hour', t.starttime) AS hour,
       count(*) AS num_trips,
       avg(t.tripduration) / 60 AS avg_duration_mins,
       avg(2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END))) AS avg_distance_km
FROM (
  SELECT t.*, pow(sin(radians(es.station_latitude - ss.station_latitude) / 2), 2)
         + cos(radians(ss.station_latitude)) * cos(radians(es.station_latitude))
         * pow(sin(radians(es.station_longitude - ss.station_longitude) / 2), 2) AS a
  FROM trips t
  LEFT JOIN stations ss ON t.start_station_id = ss.station_id
  LEFT JOIN stations es ON t.end_station_id = es.station_id) t
GROUP BY 1
ORDER BY hour
"""


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday name of the start time, busiest first."""
    trips = read_table(spark, data_dir, "trips")
    return (trips.groupBy(weekday_abbr("starttime").alias("day"))
                 .agg(F.count(F.lit(1)).alias("num_trips"))
                 .orderBy(F.col("num_trips").desc(), F.col("day")))


TRIPS_BY_WEEKDAY_SQL = """
SELECT strftime(starttime, '%a') AS day, count(*) AS num_trips
FROM trips GROUP BY 1 ORDER BY num_trips DESC, day
"""


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month name of the start time, all years together, busiest first."""
    trips = read_table(spark, data_dir, "trips")
    return (trips.groupBy(month_abbr("starttime").alias("month"))
                 .agg(F.count(F.lit(1)).alias("num_trips"))
                 .orderBy(F.col("num_trips").desc(), F.col("month")))


TRIPS_BY_MONTH_SQL = """
SELECT strftime(starttime, '%b') AS month, count(*) AS num_trips
FROM trips GROUP BY 1 ORDER BY num_trips DESC, month
"""


def top_stations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` start station names with the most rides, numbered by rank.

    Names are grouped exactly as stored; trips without a known, named start
    station form one NULL group.  Ties go to the smaller name, NULL last.
    """
    trips = read_table(spark, data_dir, "trips").select("start_station_id")
    names = _stations(spark, data_dir, "start").select("start_sid", "start_station_name")
    counts = (trips.join(names, trips.start_station_id == names.start_sid, "left")
                   .groupBy(F.col("start_station_name").alias("station"))
                   .agg(F.count(F.lit(1)).alias("rides")))
    ranked = top_k_ranked(counts, k, [F.col("rides").desc(), F.col("station").asc_nulls_last()])
    return ranked.select("rank", "station", "rides")


TOP_STATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rides DESC, station ASC NULLS LAST) AS INTEGER) AS rank,
       station, rides
FROM (SELECT s.station_name AS station, count(*) AS rides
      FROM trips t LEFT JOIN stations s ON t.start_station_id = s.station_id
      GROUP BY 1)
ORDER BY rides DESC, station ASC NULLS LAST
LIMIT 20
"""

ENRICHED_COLUMNS = ["tripduration", "starttime", "stoptime",
                    "start_station_name", "start_station_latitude", "start_station_longitude",
                    "end_station_name", "end_station_latitude", "end_station_longitude",
                    "bikeid", "usertype", "birth_year", "gender", "program_name"]


def enrich(spark: SparkSession, data_dir: str, trips: DataFrame,
           max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Inner-join trips to both stations and to programs (the enriched layout)."""
    programs = read_table(spark, data_dir, "programs").withColumnRenamed("program_id", "p_id")
    joined = with_stations(spark, data_dir, trips, "inner", max_rows)
    joined = join_dimension(joined, programs, "program_id", "p_id", "inner", max_rows)
    return joined.select(*ENRICHED_COLUMNS)


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with station names and coordinates and program name; unmatched trips drop out.

    Also published as the temporary view ``trips_enriched`` for SQL readers.
    """
    df = enrich(spark, data_dir, read_table(spark, data_dir, "trips"))
    df.createOrReplaceTempView("trips_enriched")
    return df


TRIPS_ENRICHED_SQL = """
SELECT t.tripduration, t.starttime, t.stoptime,
       ss.station_name AS start_station_name, ss.station_latitude AS start_station_latitude,
       ss.station_longitude AS start_station_longitude,
       es.station_name AS end_station_name, es.station_latitude AS end_station_latitude,
       es.station_longitude AS end_station_longitude,
       t.bikeid, t.usertype, t.birth_year, t.gender, p.program_name
FROM trips t
JOIN stations ss ON t.start_station_id = ss.station_id
JOIN stations es ON t.end_station_id = es.station_id
JOIN programs p ON t.program_id = p.program_id
"""


def trips_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips per program name, NULL names forming one group, busiest first."""
    trips = read_table(spark, data_dir, "trips").select("start_station_id", "end_station_id", "program_id")
    st = dimension(spark, data_dir, "stations").select("station_id")
    programs = dimension(spark, data_dir, "programs")
    joined = (trips.join(st.withColumnRenamed("station_id", "s"), F.col("start_station_id") == F.col("s"), "left_semi")
                   .join(st.withColumnRenamed("station_id", "e"), F.col("end_station_id") == F.col("e"), "left_semi")
                   .join(programs, "program_id", "inner"))
    return (joined.groupBy("program_name").agg(F.count(F.lit(1)).alias("num_trips"))
                  .orderBy(F.col("num_trips").desc(), F.col("program_name").asc_nulls_last()))


TRIPS_BY_PROGRAM_SQL = """
SELECT p.program_name, count(*) AS num_trips
FROM trips t
JOIN stations ss ON t.start_station_id = ss.station_id
JOIN stations es ON t.end_station_id = es.station_id
JOIN programs p ON t.program_id = p.program_id
GROUP BY 1 ORDER BY num_trips DESC
"""


def trips_for_period(spark: SparkSession, data_dir: str, year: int | None = 2019,
                     month: str | None = None) -> DataFrame:
    """Trips that started in one calendar year, or in one month given as YYYY-MM.

    The period becomes a half-open range on ``starttime`` that the Parquet
    scan uses to skip row groups.
    """
    start, end = period_bounds(year, month)
    return read_table(spark, data_dir, "trips").where(within("starttime", start, end)).select(*TRIPS_COLUMNS)


TRIPS_FOR_PERIOD_SQL = """
SELECT * FROM trips
WHERE starttime >= TIMESTAMP '2019-01-01 00:00:00' AND starttime < TIMESTAMP '2020-01-01 00:00:00'
"""


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km of every trip between its stations; NULL when a coordinate is unknown."""
    wide = trips_wide(spark, data_dir)
    return wide.select("starttime", "bikeid", "start_station_id", "end_station_id", "tripduration",
                       _distance().alias("distance_km"))


TRIP_DISTANCES_SQL = """
SELECT starttime, bikeid, start_station_id, end_station_id, tripduration,
       2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS distance_km
FROM (
  SELECT t.*, pow(sin(radians(es.station_latitude - ss.station_latitude) / 2), 2)
         + cos(radians(ss.station_latitude)) * cos(radians(es.station_latitude))
         * pow(sin(radians(es.station_longitude - ss.station_longitude) / 2), 2) AS a
  FROM trips t
  LEFT JOIN stations ss ON t.start_station_id = ss.station_id
  LEFT JOIN stations es ON t.end_station_id = es.station_id)
"""


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean minutes for every ordered (start, end) station pair."""
    trips = read_table(spark, data_dir, "trips")
    return (trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
                 .groupBy("start_station_id", "end_station_id")
                 .agg(F.count(F.lit(1)).alias("num_trips"),
                      (F.avg("tripduration") / 60).alias("avg_duration_mins")))


STATION_FLOWS_SQL = """
SELECT start_station_id, end_station_id, count(*) AS num_trips, avg(tripduration) / 60 AS avg_duration_mins
FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY 1, 2
"""


def station_net_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net gain per station and day.

    Each trip becomes a departure event and an arrival event, and one
    aggregation counts both, so the data is shuffled once.
    """
    trips = read_table(spark, data_dir, "trips")
    events = trips.select(F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("starttime").alias("day"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date("stoptime").alias("day"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")))).alias("e")).select("e.*")
    daily = (events.where(F.col("station_id").isNotNull())
                   .groupBy("station_id", "day")
                   .agg(F.sum("dep").cast("bigint").alias("departures"),
                        F.sum("arr").cast("bigint").alias("arrivals")))
    return daily.withColumn("net", F.col("arrivals") - F.col("departures"))


STATION_NET_FLOW_DAILY_SQL = """
SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM (SELECT start_station_id AS station_id, CAST(starttime AS DATE) AS day, 1 AS dep, 0 AS arr FROM trips
      UNION ALL
      SELECT end_station_id, CAST(stoptime AS DATE), 0, 1 FROM trips)
WHERE station_id IS NOT NULL
GROUP BY 1, 2
"""


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of a bike between trips: its next trip starts where the previous one did not end.

    Exact repeated rows count once.  A bike with a huge share of all trips
    must not land in one task, so rows are hash-partitioned once by bike and
    day; the deduplication, the ordering window and the per-day first and
    last trips all reuse that partitioning.  A day's first trip is linked to
    the last trip of the bike's previous active day through a small summary
    whose per-bike size is bounded by the calendar, not by the data.  The
    ordered rows feed three branches, so they are checkpointed once to the
    shared checkpoint folder rather than recomputed per branch.
    """
    shared_dir(spark)
    trips = read_table(spark, data_dir, "trips").select(*TRIPS_COLUMNS)
    trips = (trips.withColumn("day", F.to_date("starttime"))
                  .repartition("bikeid", "day").dropDuplicates())
    order = [F.col("starttime"), F.col("stoptime"), F.col("start_station_id").asc_nulls_last(),
             F.col("end_station_id").asc_nulls_last(), F.col("tripduration").asc_nulls_last()]
    w = Window.partitionBy("bikeid", "day").orderBy(*order)
    seq = (trips.withColumn("pos", F.row_number().over(w))
                .withColumn("prev_end", F.lag("end_station_id").over(w))
                .withColumn("prev_stop", F.lag("stoptime").over(w))
                .withColumn("trips_that_day", F.count(F.lit(1)).over(Window.partitionBy("bikeid", "day")))
                .select("bikeid", "day", "start_station_id", "end_station_id", "starttime", "stoptime",
                        "pos", "prev_end", "prev_stop", "trips_that_day")
                .checkpoint())
    last_of_day = seq.where(F.col("pos") == F.col("trips_that_day"))
    wd = Window.partitionBy("bikeid").orderBy("day")
    carried = last_of_day.select("bikeid", "day",
                                 F.lag("end_station_id").over(wd).alias("prev_end"),
                                 F.lag("stoptime").over(wd).alias("prev_stop"))
    firsts = (seq.where(F.col("pos") == 1).select("bikeid", "day", "start_station_id", "starttime")
                 .join(carried, ["bikeid", "day"]))
    later = seq.where(F.col("pos") > 1).select("bikeid", "day", "start_station_id", "starttime",
                                               "prev_end", "prev_stop")
    moved = firsts.unionByName(later).select(
        "bikeid", F.col("prev_end").alias("from_station_id"), F.col("start_station_id").alias("to_station_id"),
        F.col("prev_stop").alias("left_at"), F.col("starttime").alias("taken_at"))
    return moved.where(F.col("from_station_id").isNotNull() & F.col("to_station_id").isNotNull()
                       & (F.col("from_station_id") != F.col("to_station_id")))


BIKE_RELOCATIONS_SQL = """
SELECT bikeid, prev_end AS from_station_id, start_station_id AS to_station_id,
       prev_stop AS left_at, starttime AS taken_at
FROM (
  SELECT *, lag(end_station_id) OVER w AS prev_end, lag(stoptime) OVER w AS prev_stop
  FROM (SELECT DISTINCT * FROM trips)
  WINDOW w AS (PARTITION BY bikeid ORDER BY starttime, stoptime, start_station_id NULLS LAST,
                                            end_station_id NULLS LAST, tripduration NULLS LAST))
WHERE prev_end IS NOT NULL AND start_station_id IS NOT NULL AND prev_end <> start_station_id
"""


def trip_chain_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes", follow: str = "rider_id") -> DataFrame:
    """Consecutive trips of a rider (or bike) with at most ``gap`` between them, as one session each.

    One account may hold a large share of all trips, so trips are put in order
    within an account's days; only one row per account and day carries the
    latest end and the number of sessions from day to day.
    """
    ends = F.greatest("starttime", F.coalesce("stoptime", "starttime"))
    trips = read_table(spark, data_dir, "rider_trips").where(F.col(follow).isNotNull()).select(
        follow, "ride_id", "starttime", ends.alias("ends"), "start_station_id", "end_station_id", F.to_date("starttime").alias("day"))
    place = [follow, "day"]
    in_day = Window.partitionBy(*place).orderBy("starttime", "ride_id")
    days_before = Window.partitionBy(follow).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    last_end = trips.groupBy(*place).agg(F.max("ends").alias("day_ends")).select(*place, F.max("day_ends").over(days_before).alias("ended_before"))
    latest = F.greatest("ended_before", F.max("ends").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    opened = trips.join(last_end, place).withColumn("latest", latest).withColumn(
        "opens", F.when(F.col("starttime") <= F.col("latest") + F.expr(f"interval {gap}"), 0).otherwise(1))
    counts = opened.groupBy(*place).agg(F.sum("opens").alias("opened")).select(
        *place, F.coalesce(F.sum("opened").over(days_before), F.lit(0)).alias("sessions_before"))
    numbered = opened.join(counts, place).withColumn("session_no", F.col("sessions_before") + F.sum("opens").over(in_day))
    order = F.struct("starttime", "ride_id")
    sessions = numbered.groupBy(follow, "session_no").agg(
        F.min("starttime").alias("started"), F.max("ends").alias("ended"), F.count(F.lit(1)).alias("num_trips"),
        F.min_by("start_station_id", order).alias("from_station_id"), F.max_by("end_station_id", order).alias("to_station_id"))
    return sessions.withColumn("round_trip", F.col("from_station_id") == F.col("to_station_id"))


TRIP_CHAIN_SESSIONS_SQL = """
WITH e AS (SELECT *, greatest(starttime, coalesce(stoptime, starttime)) AS ends FROM rider_trips WHERE rider_id IS NOT NULL),
     l AS (SELECT *, max(ends) OVER (PARTITION BY rider_id ORDER BY starttime, ride_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM e),
     n AS (SELECT *, sum(CASE WHEN starttime <= latest + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                       OVER (PARTITION BY rider_id ORDER BY starttime, ride_id) AS session_no FROM l)
SELECT rider_id, CAST(session_no AS BIGINT) AS session_no, min(starttime) AS started, max(ends) AS ended, count(*) AS num_trips,
       first(start_station_id ORDER BY starttime, ride_id) AS from_station_id,
       last(end_station_id ORDER BY starttime, ride_id) AS to_station_id,
       first(start_station_id ORDER BY starttime, ride_id) = last(end_station_id ORDER BY starttime, ride_id) AS round_trip
FROM n GROUP BY 1, 2
"""
