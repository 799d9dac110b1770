"""Trip reports against their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ridgeline.plans import quality, trips
from tests.conftest import assert_same

TRIP_QUERIES = ["hourly_trip_stats", "hourly_trip_stats_wide", "trips_by_weekday", "trips_by_month",
                "top_stations", "trips_enriched", "trips_by_program", "trips_for_period",
                "trip_distances", "station_flows", "station_net_flow_daily", "bike_relocations"]
QUALITY_QUERIES = ["duplicate_trip_report", "orphan_station_report", "trip_quality_report"]


@pytest.mark.parametrize("name", TRIP_QUERIES)
def test_trip_query_matches_sql(spark, sf01, duck, name):
    rows = getattr(trips, name)(spark, sf01).collect()
    assert_same(rows, duck.sql(getattr(trips, name.upper() + "_SQL")).fetchall())


@pytest.mark.parametrize("name", QUALITY_QUERIES)
def test_quality_query_matches_sql(spark, sf01, duck, name):
    rows = getattr(quality, name)(spark, sf01).collect()
    assert_same(rows, duck.sql(getattr(quality, name.upper() + "_SQL")).fetchall())


def test_ordered_reports_keep_their_order(spark, sf01, duck):
    got = [tuple(r) for r in trips.top_stations(spark, sf01).collect()]
    assert [r[0] for r in got] == list(range(1, 21))
    assert got == [tuple(r) for r in duck.sql(trips.TOP_STATIONS_SQL).fetchall()]
    hourly = trips.hourly_trip_stats(spark, sf01).collect()
    dists = [r.avg_distance_km for r in hourly if r.avg_distance_km is not None]
    assert dists == sorted(dists, reverse=True)


def test_row_counts_cover_every_table(spark, sf01, duck):
    got = {r.table_name: r.row_count for r in quality.table_row_counts(spark, sf01).collect()}
    for t, n in got.items():
        assert n == duck.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0]
    assert set(got) == set(quality.STORED_TABLES)


def test_relocations_split_by_day_match_one_window(spark):
    # Made-up trips of two bikes crossing midnight, with a NULL end and an exact copy.
    rows = [
        (600, "2020-01-01 23:50:00", "2020-01-02 00:00:00", 1, 2, 7, "Subscriber", 1990, 1, 1),
        (600, "2020-01-01 23:50:00", "2020-01-02 00:00:00", 1, 2, 7, "Subscriber", 1990, 1, 1),
        (300, "2020-01-02 08:00:00", "2020-01-02 08:05:00", 3, None, 7, "Subscriber", 1990, 1, 1),
        (300, "2020-01-05 09:00:00", "2020-01-05 09:05:00", 4, 5, 7, "Customer", 1990, 1, 1),
        (300, "2020-01-05 10:00:00", "2020-01-05 10:05:00", 5, 6, 7, "Customer", 1990, 1, 1),
        (300, "2020-01-03 10:00:00", "2020-01-03 10:05:00", 9, 9, 8, None, None, 0, None),
        (300, "2020-01-04 10:00:00", "2020-01-04 10:05:00", 8, 9, 8, None, None, 0, None),
    ]
    cols = ("tripduration string, starttime string, stoptime string, start_station_id long, "
            "end_station_id long, bikeid long, usertype string, birth_year long, gender long, program_id long")
    df = spark.createDataFrame(rows, cols).select(
        F.col("tripduration").cast("bigint"), F.to_timestamp_ntz("starttime").alias("starttime"),
        F.to_timestamp_ntz("stoptime").alias("stoptime"), "start_station_id", "end_station_id", "bikeid",
        "usertype", "birth_year", "gender", "program_id")
    import tempfile
    d = tempfile.mkdtemp(prefix="ridgeline-reloc-")
    df.write.parquet(f"{d}/trips.parquet")
    got = sorted((r.bikeid, r.from_station_id, r.to_station_id) for r in trips.bike_relocations(spark, d).collect())
    assert got == [(7, 2, 3), (8, 9, 8)]


def test_relocations_with_one_bike_holding_a_third_of_rows(spark, tmp_path):
    import datetime as dt
    import random

    import duckdb
    # Made-up trips: bike 1 makes a third of all trips over 40 days; ids repeat, some are NULL.
    rng = random.Random(5)
    rows = []
    start = dt.datetime(2021, 3, 1)
    for i in range(1800):
        bike = 1 if i % 3 == 0 else rng.randint(2, 60)
        t0 = start + dt.timedelta(minutes=rng.randint(0, 40 * 24 * 60))
        dur = rng.randint(60, 3000)
        s = rng.choice([None, 1, 2, 3, 4, 5, 6])
        e = rng.choice([None, 1, 2, 3, 4, 5, 6])
        rows.append((dur, t0, t0 + dt.timedelta(seconds=dur), s, e, bike, "Subscriber", 1990, 1, 1))
    rows += rows[:30]
    schema = ("tripduration long, starttime timestamp_ntz, stoptime timestamp_ntz, start_station_id long, "
              "end_station_id long, bikeid long, usertype string, birth_year long, gender long, program_id long")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "trips.parquet"))
    got = trips.bike_relocations(spark, str(tmp_path)).collect()
    con = duckdb.connect()
    con.sql(f"CREATE VIEW trips AS SELECT * FROM '{tmp_path}/trips.parquet'")
    expected = con.sql(trips.BIKE_RELOCATIONS_SQL).fetchall()
    assert_same(got, expected)
    assert sum(1 for r in got if r.bikeid == 1) > 100
