"""Approximate aggregates and network measures over trips.

Sketch aggregates (HyperLogLog++, quantile summaries) merge map-side, so a
station holding a large share of all trips adds work to many tasks, not one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import shared_dir
from ridgeline.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_bikes_daily(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Distinct bikes per day of start time, within 5% of the exact count.

    A HyperLogLog++ sketch (``exact=False``) is off by one bike now and then
    on small days, which is more than 5% below about 20 bikes.  The exact
    count is cheap here: Spark deduplicates (day, bike) pairs map-side and
    shuffles at most one row per pair, and the pairs are bounded by fleet
    size times days of history, not by the number of trips.
    """
    trips = read_table(spark, data_dir, "trips")
    bikes = F.count_distinct("bikeid") if exact else F.approx_count_distinct("bikeid", DISTINCT_RSD)
    return trips.groupBy(F.to_date("starttime").alias("day")).agg(bikes.alias("bikes"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and approximate median and 90th percentile duration per start station."""
    trips = read_table(spark, data_dir, "trips").where(
        F.col("start_station_id").isNotNull() & F.col("tripduration").isNotNull())
    q = (trips.groupBy("start_station_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx("tripduration", [0.5, 0.9], QUANTILE_ACCURACY).alias("q")))
    return q.select("start_station_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_stations(spark: SparkSession, data_dir: str, include_share: float = 0.01,
                        exclude_share: float = 0.005, limit: int = 200) -> DataFrame:
    """Start stations with a large share of all trips, with their trip counts.

    Counting per station costs one map-side partial aggregate per task and a
    shuffle of at most one row per station and task, so exact counts are as
    cheap as a sketch here and trivially within any error bound.  Stations at
    or above the midpoint of the two shares are kept, so every station with
    ``include_share`` of trips appears and none below ``exclude_share`` does.
    """
    trips = read_table(spark, data_dir, "trips")
    total = trips.count()
    cut = (include_share + exclude_share) / 2 * total
    counts = (trips.where(F.col("start_station_id").isNotNull())
                   .groupBy("start_station_id").agg(F.count(F.lit(1)).alias("est")))
    return counts.where(F.col("est") >= cut).orderBy(F.col("est").desc(), "start_station_id").limit(limit)


DAMPING = 0.85


def station_flow_rank(spark: SparkSession, data_dir: str, tolerance: float = 1e-12,
                      max_iterations: int = 300) -> DataFrame:
    """PageRank of stations over the trip-count weighted flow graph.

    Scores sum to 1 and satisfy
    r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/out(a) + sum over sinks r(a)/N).
    The graph is aggregated once (one row per station pair); each iteration
    joins it with the current scores, which is a few kilobytes per station,
    and the scores are checkpointed every iteration so the plan stays flat.
    One aggregate per iteration yields both the convergence step and the
    mass of stations without outgoing trips, the only values the driver sees.
    """
    shared_dir(spark)
    trips = read_table(spark, data_dir, "trips").where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    edges = (trips.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
                  .agg(F.count(F.lit(1)).alias("w")))
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    links = (edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
                  .checkpoint())
    ids = read_table(spark, data_dir, "trips").select(
        F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"))
    nodes = (ids.where(F.col("station_id").isNotNull()).distinct()
                .join(out.select(F.col("src").alias("station_id"), F.lit(False).alias("sink")), "station_id", "left")
                .select("station_id", F.coalesce("sink", F.lit(True)).alias("sink"))
                .checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("station_id", F.lit(0.0).alias("score"))
    ranks = nodes.select("station_id", "sink", F.lit(1.0 / n).alias("score")).checkpoint()
    sink_mass = ranks.where("sink").agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_iterations):
        base = (1 - DAMPING) / n + DAMPING * sink_mass / n
        contrib = (links.join(ranks.select(F.col("station_id").alias("src"), "score"), "src")
                        .groupBy(F.col("dst").alias("station_id"))
                        .agg(F.sum(F.col("score") * F.col("p")).alias("c")))
        new = (ranks.select("station_id", "sink", F.col("score").alias("old"))
                    .join(contrib, "station_id", "left")
                    .select("station_id", "sink", "old",
                            (F.lit(base) + DAMPING * F.coalesce("c", F.lit(0.0))).alias("score"))
                    .checkpoint())
        step = new.agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
                       F.sum(F.when(F.col("sink"), F.col("score")).otherwise(0.0)).alias("sink_mass")).first()
        delta, sink_mass = step.delta, step.sink_mass or 0.0
        ranks = new.drop("old")
        if delta < tolerance:
            break
    else:
        raise RuntimeError(f"scores still change by {delta:g} after {max_iterations} iterations")
    return ranks.select("station_id", "score")
