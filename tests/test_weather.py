"""Weather jobs against reference SQL, plus load, quarantine and file-reading checks."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridgeline.functions import documents as J
from ridgeline.plans import weather
from ridgeline.sources.files import list_landings, read_landed_lines
from tests.conftest import assert_same

SQL_CHECKED = ["weather_observations", "conditions_by_city", "hourly_weather_summary",
               "trips_by_conditions", "trips_with_weather", "ridership_by_temperature_band",
               "weather_doc_quality", "weather_dedup", "weather_coverage_gaps"]


@pytest.fixture(scope="module")
def duck_utc(duck):
    duck.sql("SET TimeZone='UTC'")
    return duck


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_weather_query_matches_sql(spark, sf01, duck_utc, name):
    rows = getattr(weather, name)(spark, sf01).collect()
    assert_same(rows, duck_utc.sql(getattr(weather, name.upper() + "_SQL")).fetchall())


def _json_rows(df):
    return sorted((r[0], r[1]) for r in df.select(F.to_json("v"), "t").collect())


def test_snow_and_stage_preview(spark, sf01):
    snow = weather.snow_observations(spark, sf01).collect()
    assert snow and all(r.city == "New York" and r.conditions == "Snow" for r in snow)
    preview = weather.weather_stage_query(spark, sf01, "weather/2019/", 20)
    assert preview.count() == 20
    few = weather.weather_stage_query(spark, sf01, "weather/2019/01/", 1000).count()
    assert 0 < few < 1000


def test_time_encodings_and_eastern_clock(spark):
    # Made-up documents: epoch seconds, ISO text with zone, missing and null times, and the
    # autumn hour that repeats in New York.
    docs = spark.createDataFrame([
        ('{"time": 1546300800}',), ('{"time": "2019-01-01T00:00:00Z"}',), ('{}',), ('{"time": null}',),
        ('{"time": 1572759000}',), ('{"time": 1572762600}',)], "doc string")
    rows = weather.weather_loadable(docs).select(J.instant_utc("v").alias("u"), "t").collect()
    import datetime as dt
    assert rows[0].u == rows[1].u == dt.datetime(2019, 1, 1)
    assert rows[0].t == dt.datetime(2018, 12, 31, 19)
    assert rows[2].t is None and rows[3].t is None
    assert rows[4].t.hour == rows[5].t.hour == 1


def test_reads_plain_and_gzip_files_alike(spark):
    root = tempfile.mkdtemp(prefix="ridgeline-files-")
    lines = ['{"a": 1}', '{"a": 2}', '{bad']
    with open(os.path.join(root, "plain.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with gzip.open(os.path.join(root, "packed.json.gz"), "wt") as f:
        f.write("\n".join(lines) + "\n")
    df = read_landed_lines(spark, root, root).withColumnRenamed("line", "doc")
    got = sorted((os.path.basename(r.file_path), r.line_number, r.doc) for r in df.collect())
    assert [g[1:] for g in got if g[0] == "plain.json"] == [(1, lines[0]), (2, lines[1]), (3, lines[2])]
    assert [g[1:] for g in got if g[0] == "packed.json.gz"] == [(1, lines[0]), (2, lines[1]), (3, lines[2])]
    assert weather.weather_rejects(df).count() == 2


def test_listing_files_reads_sizes_without_content(spark):
    root = tempfile.mkdtemp(prefix="ridgeline-list-")
    os.makedirs(os.path.join(root, "2019"))
    with open(os.path.join(root, "2019", "a.csv"), "w") as f:
        f.write("1,2\n")
    with gzip.open(os.path.join(root, "b.csv.gz"), "wt") as f:
        f.write("3,4\n")
    got = {os.path.basename(r.path): r.size for r in list_landings(spark, root).collect()}
    assert got["a.csv"] == 4 and set(got) == {"a.csv", "b.csv.gz"}


def test_json_null_stays_distinct_from_a_missing_key(spark):
    # Made-up documents: a null value, a missing key, and a null inside the condition list.
    docs = spark.createDataFrame([('{"time": null, "wind": null}',), ('{"time": 1}',),
                                  ('{"time": 1, "weather": [null]}',)], "doc string")
    got = [r[0] for r in weather.weather_loadable(docs).select(F.to_json("v")).collect()]
    assert got == ['{"time":null,"wind":null}', '{"time":1}', '{"time":1,"weather":[null]}']
    kinds = weather.weather_loadable(docs).select(J.absent("v", "$.wind").alias("w")).collect()
    assert [r.w for r in kinds] == [True, True, True]
