"""Stations without bikes, trips under way and weather warnings against reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from ridgeline.plans import availability, warnings
from tests.conftest import assert_same


@pytest.mark.parametrize("job, sql", [
    (availability.station_hourly_availability, availability.STATION_HOURLY_AVAILABILITY_SQL),
    (availability.station_empty_rank, availability.STATION_EMPTY_RANK_SQL),
    (availability.trips_under_way_peak, availability.TRIPS_UNDER_WAY_PEAK_SQL),
    (warnings.trips_under_warnings, warnings.TRIPS_UNDER_WARNINGS_SQL)])
def test_job_matches_sql(spark, sf01, duck, job, sql):
    rows = job(spark, sf01).collect()
    assert rows
    assert_same(rows, duck.sql(sql).fetchall())


def test_edges_of_warnings(spark):
    """A trip that ends as a warning begins counts; one that starts as it ends does not."""
    def at(hour: int, day: int = 1) -> dt.datetime:
        return dt.datetime(2020, 1, day, hour)
    trips = spark.createDataFrame([(1, at(8), at(9), 5), (2, at(12), at(13), 5), (3, at(10), at(7), 5), (4, at(23), at(11, 3), 5)],
                                  "bikeid long, starttime timestamp_ntz, stoptime timestamp_ntz, start_station_id long")
    held = spark.createDataFrame([(7, "Snow", 1, at(9), at(12)), (8, "Snow", 1, at(9), at(9)), (9, None, None, at(22, 2), at(20, 4))],
                                 "warning_id long, kind string, level long, starttime timestamp_ntz, endtime timestamp_ntz")
    found = {(r.warning_id, r.bikeid, r.seconds) for r in warnings.overlapping(trips, held).collect()}
    assert found == {(7, 1, 0), (7, 3, 0), (9, 4, 13 * 3600)}
