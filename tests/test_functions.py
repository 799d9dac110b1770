"""Column helpers on edge cases: second boundaries, daylight-saving changes, masking and periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridgeline.functions import documents as J
from ridgeline.functions.masking import redact
from ridgeline.functions.temporal import hour_of, month_abbr, period_bounds, weekday_abbr, whole_seconds_between


def test_seconds_count_boundaries_crossed(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00.9", "2024-01-01 00:00:01.1")], "a string, b string").select(
        F.to_timestamp_ntz("a").alias("a"), F.to_timestamp_ntz("b").alias("b"))
    assert df.select(whole_seconds_between("a", "b")).first()[0] == 1


def test_wall_clock_hours_do_not_move_on_daylight_saving_days(spark):
    df = spark.createDataFrame([("2019-03-10 02:30:00",), ("2019-11-03 01:30:00",)], "s string").select(
        F.to_timestamp_ntz("s").alias("t"))
    got = [r[0] for r in df.select(hour_of("t")).collect()]
    assert got == [dt.datetime(2019, 3, 10, 2), dt.datetime(2019, 11, 3, 1)]
    assert df.select(hour_of("t")).schema[0].dataType.typeName() == "timestamp_ntz"


def test_eastern_clock_across_both_changes(spark):
    # Epoch seconds: 06:30 UTC on 2019-03-10 (after spring forward) and 05:30 / 06:30 UTC on 2019-11-03.
    docs = spark.createDataFrame([('{"time": 1552199400}',), ('{"time": 1572759000}',), ('{"time": 1572762600}',)],
                                 "doc string")
    got = [r[0] for r in docs.select(J.to_zone(J.instant_utc(J.parse_strict("doc")), "America/New_York")).collect()]
    assert got == [dt.datetime(2019, 3, 10, 1, 30),
                   dt.datetime(2019, 11, 3, 1, 30), dt.datetime(2019, 11, 3, 1, 30)]


def test_names_and_periods(spark):
    df = spark.createDataFrame([("2024-02-05 10:00:00",)], "s string").select(F.to_timestamp_ntz("s").alias("t"))
    assert tuple(df.select(weekday_abbr("t"), month_abbr("t")).first()) == ("Mon", "Feb")
    assert period_bounds(month="2018-12") == (dt.datetime(2018, 12, 1), dt.datetime(2019, 1, 1))
    assert period_bounds(2019) == (dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 1))


def test_masking_keeps_null_and_hashes_utf8(spark):
    df = spark.createDataFrame([("Straße 7",), (None,)], "s string")
    got = [r[0] for r in df.select(redact("s")).collect()]
    import hashlib
    assert got == [f"REDACTED ({hashlib.md5('Straße 7'.encode()).hexdigest()})", None]


def test_jobs_pin_utc_whatever_the_session_zone(spark, sf01, duck):
    from ridgeline.plans import trips as trip_reports
    from tests.conftest import assert_same
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = trip_reports.hourly_trip_stats_wide(spark, sf01).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(rows, duck.sql(trip_reports.HOURLY_TRIP_STATS_WIDE_SQL).fetchall())


def test_counting_separators_in_text_overcounts_when_values_contain_them(spark):
    # Made-up job lists: plain queries, and a query text that itself contains the separator.
    docs = spark.createDataFrame([('{"queries": [{"q": "a"}, {"q": "b"}, {"q": "c"}]}',),
                                  ('{"queries": [{"q": "x},{y"}, {"q": "z"}]}',)], "doc string")
    v = J.parse_strict("doc")
    got = [tuple(r) for r in docs.select(J.count_in_text(v, "},{") + 1, F.size(J.array_at(v, "$.queries"))).collect()]
    assert got == [(3, 3), (3, 2)]


def test_command_line_runs_a_job_and_writes_parquet(spark, sf001, tmp_path, capsys):
    from ridgeline.__main__ import main
    assert main(["--list"]) == 0
    assert "hourly_trip_stats" in capsys.readouterr().out
    out = str(tmp_path / "out")
    assert main(["trips_by_month", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 12


def test_strict_parsing_rejects_text_around_the_value(spark):
    """Deliberately broken JSON texts, made up for the test."""
    good = ['{"a":1}', ' {"a":[1,{"b":"]}"}]} ', "[1,2]", "3", '"x"', "[]"]
    bad = ['{"a":1} xyz', '{"a":1}}', '{"a":1}{"b":2}', '{"a":1}]', "1,2", '1,"b":2', "1] 2", "", " ", '{"a":1,"a":2}', "01", '{"a":']
    rows = spark.createDataFrame([(t,) for t in good + bad], "doc string").select("doc", J.parse_strict("doc").isNotNull().alias("ok")).collect()
    assert [r.doc for r in rows if r.ok] == good
    broken = spark.sql("SELECT CAST(X'7B2261223A22FF227D' AS STRING) AS doc")
    assert broken.select(J.parse_strict("doc")).first()[0] is None
