"""How many bikes are docked or under way over time, and which stations run out of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.temporal import hour_of
from ridgeline.sources.tables import read_table


def station_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and bikes docked at the end of the hour, for hours in which a station changes.

    A bike is docked from the end of a trip until its next trip starts,
    wherever that is.  Every trip adds at most four hourly events, which are
    summed per station and hour before the running total, so a busy station
    costs its hours and not its trips.  A bike's trips are ordered day by day,
    and each day is told when the next one starts, so a bike with a great share
    of all trips is spread over many tasks.
    """
    trips = read_table(spark, data_dir, "trips").distinct().withColumn("day", F.to_date("starttime"))
    later = trips.groupBy("bikeid", "day").agg(F.min("starttime").alias("opens")).select(
        "bikeid", "day", F.lead("opens").over(Window.partitionBy("bikeid").orderBy("day")).alias("later"))
    order = [F.col(c).asc_nulls_last() for c in ("starttime", "stoptime", "start_station_id", "end_station_id", "tripduration")]
    in_day = F.lead("starttime").over(Window.partitionBy("bikeid", "day").orderBy(*order))
    moved = trips.join(later, ["bikeid", "day"]).select("start_station_id", "end_station_id", "starttime", F.greatest("starttime", "stoptime").alias("arrived"),
                         F.coalesce(in_day, "later").alias("leaves"))
    stays = F.col("leaves").isNull() | (F.col("leaves") > F.col("arrived"))

    def event(station: str, time: str, departures: int, arrivals: int, docked: F.Column) -> F.Column:
        return F.struct(F.col(station).alias("station_id"), hour_of(time).alias("hour"), F.lit(departures).alias("departures"),
                        F.lit(arrivals).alias("arrivals"), docked.alias("change"))

    events = moved.select(F.inline(F.array(
        event("start_station_id", "starttime", 1, 0, F.lit(0)),
        event("end_station_id", "arrived", 0, 1, stays.cast("int")),
        event("end_station_id", "leaves", 0, 0, -stays.cast("int"))))).where("station_id is not null and hour is not null")
    hourly = events.groupBy("station_id", "hour").agg(*(F.sum(c).alias(c) for c in ("departures", "arrivals", "change")))
    total = F.sum("change").over(Window.partitionBy("station_id").orderBy("hour"))
    return hourly.select("station_id", "hour", "departures", "arrivals", total.alias("docked"), "change").where(
        "departures > 0 or arrivals > 0 or change != 0").drop("change")


def station_empty_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations by how often they ran out of bikes, then by how long they were empty.

    A report holds until the station's next one.  Reports are linked within a
    station and day; the day's edges come from a summary with one row per
    station and day, so a station that reports far more than others is spread
    over many tasks.
    """
    valid = read_table(spark, data_dir, "station_status").where(F.col("bikes").isNotNull())
    reports = valid.groupBy("station_id", F.col("reported_at").alias("at")).agg(F.max_by("bikes", "report_id").alias("bikes")).withColumn(
        "day", F.to_date("at"))
    end = reports.agg(F.max("at").alias("end"))
    station = Window.partitionBy("station_id").orderBy("day")
    edges = reports.groupBy("station_id", "day").agg(F.min("at").alias("opens"), F.max_by("bikes", "at").alias("closes_with")).select(
        "station_id", "day", F.lead("opens").over(station).alias("next_opens"), F.lag("closes_with").over(station).alias("left"))
    in_day = Window.partitionBy("station_id", "day").orderBy("at")
    linked = reports.join(edges, ["station_id", "day"]).select(
        "station_id", "at", "bikes", F.coalesce(F.lag("bikes").over(in_day), "left").alias("before"),
        F.coalesce(F.lead("at").over(in_day), "next_opens").alias("until"))
    empty = F.col("bikes") == 0
    lasts = F.timestamp_diff("MICROSECOND", F.col("at"), F.coalesce("until", "end"))
    # A single row, whatever the size of the data.
    ranked = linked.join(F.broadcast(end)).groupBy("station_id").agg(
        F.count_if(empty & (F.coalesce("before", F.lit(1)) > 0)).alias("times_empty"),
        F.floor(F.sum(F.when(empty, lasts).otherwise(0)) / 1_000_000).cast("bigint").alias("seconds_empty"))
    order = Window.orderBy(F.desc("times_empty"), F.desc("seconds_empty"), "station_id")
    return ranked.select(F.row_number().over(order).cast("bigint").alias("rank"), "station_id", "times_empty", "seconds_empty")


def trips_under_way_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest number of trips under way at once on each day, and when it was first reached.

    Every day starts with the trips that began before it, so days are counted
    apart from each other; starts and ends are summed per moment first.
    """
    trips = read_table(spark, data_dir, "trips").distinct().where("stoptime > starttime")
    last_day = F.to_date(F.col("stoptime") - F.expr("interval 1 microsecond"))
    days = trips.select("starttime", "stoptime", F.explode(F.sequence(F.to_date("starttime"), last_day, F.expr("interval 1 day"))).alias("day"))
    begin = F.greatest("starttime", F.col("day").cast("timestamp_ntz"))
    changes = days.select("day", F.inline(F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change")), F.struct(F.col("stoptime").alias("at"), F.lit(-1).alias("change")))))
    moments = changes.where(F.to_date("at") == F.col("day")).groupBy("day", "at").agg(F.sum("change").alias("change"))
    running = moments.select("day", "at", F.sum("change").over(Window.partitionBy("day").orderBy("at")).alias("trips"))
    return running.groupBy("day").agg(F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_at"))


STATION_EMPTY_RANK_SQL = """
WITH reports AS (SELECT station_id, reported_at, arg_max(bikes, report_id) AS bikes
                 FROM station_status WHERE bikes IS NOT NULL GROUP BY 1, 2),
linked AS (SELECT *, lag(bikes, 1, 1) OVER own AS before,
                  lead(reported_at, 1, (SELECT max(reported_at) FROM reports)) OVER own AS until
           FROM reports WINDOW own AS (PARTITION BY station_id ORDER BY reported_at)),
totals AS (SELECT station_id, count(*) FILTER (WHERE bikes = 0 AND before > 0) AS times_empty,
                  coalesce(sum(date_sub('second', reported_at, until)) FILTER (WHERE bikes = 0), 0) AS seconds_empty
           FROM linked GROUP BY 1)
SELECT row_number() OVER (ORDER BY times_empty DESC, seconds_empty DESC, station_id) AS rank, * FROM totals
"""

TRIPS_UNDER_WAY_PEAK_SQL = """
WITH rides AS (SELECT row_number() OVER () AS id, starttime, stoptime FROM (SELECT DISTINCT * FROM trips) WHERE stoptime > starttime),
moments AS (SELECT DISTINCT starttime AS moment FROM rides
            UNION SELECT unnest(generate_series(date_trunc('day', starttime), stoptime, INTERVAL 1 DAY)) FROM rides),
counted AS (SELECT moment, count(*) AS trips FROM moments JOIN rides ON starttime <= moment AND stoptime > moment GROUP BY 1)
SELECT moment::DATE AS day, max(trips) AS peak_trips, arg_min(moment, (-trips, moment)) AS peak_at FROM counted GROUP BY 1
"""

STATION_HOURLY_AVAILABILITY_SQL = """
WITH stays AS (
  SELECT *, greatest(starttime, stoptime) AS arrived,
         lead(starttime) OVER (PARTITION BY bikeid ORDER BY starttime, stoptime, start_station_id NULLS LAST,
                               end_station_id NULLS LAST, tripduration NULLS LAST) AS leaves
  FROM (SELECT DISTINCT * FROM trips)),
changes AS (
  SELECT start_station_id AS station_id, date_trunc('hour', starttime) AS hour, 1 AS departures, 0 AS arrivals, 0 AS docked FROM stays
  UNION ALL SELECT end_station_id, date_trunc('hour', arrived), 0, 1, 0 FROM stays
  UNION ALL SELECT end_station_id, date_trunc('hour', arrived), 0, 0, 1 FROM stays WHERE leaves IS NULL OR leaves > arrived
  UNION ALL SELECT end_station_id, date_trunc('hour', leaves), 0, 0, -1 FROM stays WHERE leaves > arrived),
hours AS (SELECT station_id, hour, sum(departures) AS departures, sum(arrivals) AS arrivals, sum(docked) AS change
          FROM changes WHERE station_id IS NOT NULL GROUP BY 1, 2)
SELECT station_id, hour, departures, arrivals, docked FROM (
  SELECT *, sum(change) OVER (PARTITION BY station_id ORDER BY hour) AS docked FROM hours)
WHERE departures > 0 OR arrivals > 0 OR change <> 0
"""
