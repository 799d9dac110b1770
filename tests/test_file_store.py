"""Files loaded into a lasting store over separate runs, the star schema and station availability."""

from __future__ import annotations

import gzip

from ridgeline.plans import availability, loads
from ridgeline.sources.files import MANY_FILES, read_landed_lines
from tests.conftest import assert_same

# Made up for the test.
TRIP = '300,"2019-01-05 08:10:00","2019-01-05 08:15:00",1,"A",40.1,-73.9,2,"B",40.2,-73.8,9,"Gold","Subscriber",1980,1'
WEATHER = '{"city":{"id":5128638,"name":"New York"},"main":{"temp":280.15},"wind":{"speed":3},"time":1546693800}'


def _put(path, *lines: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with (gzip.open if path.suffix == ".gz" else open)(path, "wb") as out:
        out.write(b"".join(line + b"\n" for line in lines))


def test_station_availability(spark, sf01, duck):
    assert_same(availability.station_hourly_availability(spark, sf01).collect(),
                duck.sql(availability.STATION_HOURLY_AVAILABILITY_SQL).fetchall())


def test_many_small_files_share_tasks(spark, tmp_path):
    for i in range(300):
        _put(tmp_path / f"{i}.txt", b"one", b"two")
    context, settings = spark.sparkContext, {key: spark.conf.get(key) for key in MANY_FILES}
    context.setJobGroup("many-small-files", "lines of many small files")
    try:
        lines = read_landed_lines(spark, [f"{tmp_path}/{i}.txt" for i in range(300)], str(tmp_path))
        assert lines.groupBy("line_number", "line").count().sort("line_number").collect() == [(1, "one", 300), (2, "two", 300)]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("many-small-files") for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(stage).numTasks for stage in stages if tracker.getStageInfo(stage)) <= 200
    assert {key: spark.conf.get(key) for key in MANY_FILES} == settings
