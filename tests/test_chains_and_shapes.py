"""Trip chains, last known weather, gaps by city and query shapes against independent statements."""

from __future__ import annotations

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from ridgeline.plans import logs, trips, weather
from tests.conftest import TABLES, assert_same


@pytest.mark.parametrize("job, sql", [
    (trips.trip_chain_sessions, trips.TRIP_CHAIN_SESSIONS_SQL),
    (weather.trips_last_known_weather, weather.TRIPS_LAST_KNOWN_WEATHER_SQL),
    (weather.weather_hourly_gaps_by_city, weather.WEATHER_HOURLY_GAPS_BY_CITY_SQL)])
def test_job_matches_its_sql(spark, sf01, job, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf01}/{t}.parquet'")
    assert_same(job(spark, sf01).collect(), con.sql(sql).fetchall())


def test_query_shapes(spark, tmp_path):
    """Log records made up for the test."""
    def job(elapsed, *queries):
        return {"elapsed": elapsed, "query-id": 1, "queries": [{"query-compiled": t, "cache-hit": h} for t, h in queries]}
    records = [{"k": "qp-batch-summary", "v": {"jobs": [job(2.0, ("in (1,22,3) a5", "miss"), ("in (4) a6", "hit")), job(None, ("x", "miss")), job(1.5, (None, "miss"))]}},
               {"k": "other", "v": {"jobs": [job(9.0, ("x", "miss"))]}}, {"k": "qp-batch-summary", "v": {"jobs": [job(3.0, ("in (7,8) a9", "miss"))]}}]
    rows = [("f.json", i, json.dumps(r)) for i, r in enumerate(records)]
    spark.createDataFrame(rows, "file_path string, line_number long, body string").write.parquet(str(tmp_path / "log_lines.parquet"))
    got = {r.shape: (r.queries, r.misses, r.jobs, r.job_time) for r in logs.log_query_shapes(spark, str(tmp_path)).collect()}
    assert got == {"in (?) a?": (3, 2, 2, 5.0), "x": (1, 1, 1, 0.0)}
    shapes = spark.createDataFrame([("a 12,3,x,4 , 5,,6",)], "t string").select(logs.query_shape(F.col("t")))
    assert shapes.first()[0] == "a ?,x,? , ?,,?"
