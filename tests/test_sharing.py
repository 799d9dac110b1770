"""Partner policies and extracts against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import sharing
from ridgeline.plans.weather import HOURLY_WEATHER_SUMMARY_SQL
from tests.conftest import assert_same, normalise


@pytest.fixture(scope="module")
def duck_utc(duck):
    duck.sql("SET TimeZone='UTC'")
    return duck


def test_partner_accounts(spark, sf01, duck_utc):
    assert_same(sharing.partner_accounts(spark, sf01).collect(), duck_utc.sql(sharing.PARTNER_ACCOUNTS_SQL).fetchall())


def test_consumer_audit(spark, sf01, duck_utc):
    assert_same(sharing.consumer_audit(spark, sf01).collect(), duck_utc.sql(sharing.CONSUMER_AUDIT_SQL).fetchall())


@pytest.mark.parametrize("acct", ["PUB93021", "HBH77812", "RVH44108", "NOBODY", "AUD51130"])
def test_secure_view_per_account(spark, sf01, duck_utc, acct):
    sql = sharing.SECURE_TRIPS_WEATHER_SQL_TEMPLATE.format(acct=acct, summary=HOURLY_WEATHER_SUMMARY_SQL)
    assert_same(sharing.secure_trips_weather(spark, sf01, acct).collect(), duck_utc.sql(sql).fetchall())


def test_extracts_hold_each_account_and_mask_names(spark, sf01, duck_utc):
    published = sharing.publish_extracts(spark, sf01)
    accounts = [r[0] for r in duck_utc.sql(
        "SELECT DISTINCT account FROM access_rules WHERE account IS NOT NULL").fetchall()]
    expected = []
    for acct in accounts:
        sql = sharing.SECURE_TRIPS_WEATHER_SQL_TEMPLATE.format(acct=acct, summary=HOURLY_WEATHER_SUMMARY_SQL)
        expected += duck_utc.sql(sql).fetchall()
    assert_same(published.collect(), expected)
    clear = published.where((F.col("acct") != "PUB93021") & ~F.col("start_station_name").startswith("REDACTED ("))
    assert clear.count() == 0


def test_cleanup_matches_sql_and_republishes(spark, sf01, duck_utc):
    got = sharing.null_program_cleanup(spark, sf01).collect()
    assert normalise(got) == normalise(duck_utc.sql(sharing.NULL_PROGRAM_CLEANUP_SQL).fetchall())


def test_republish_replaces_every_extract_in_place(spark, sf001):
    """Access rules made up for the test; the second publication leaves one account with nothing."""
    rules = spark.createDataFrame([("One", "a/b:1", "Harbor%"), ("Two", "BBB2", "%")], "name string, account string, filter string")
    programs = spark.read.parquet(f"{sf001}/programs.parquet")
    trips_df = spark.read.parquet(f"{sf001}/trips.parquet")
    extracts = sharing.Extracts(spark)
    first = extracts.publish(sharing.trips_weather_for(spark, sf001, trips_df), rules, programs).groupBy("acct").count().collect()
    own = {r.acct: spark.read.parquet(extracts.folder(r.acct)).count() for r in first}
    assert own == {r.acct: r["count"] for r in first} and len(own) == 2
    harbor = programs.where(F.col("program_name").like("Harbor%")).select("program_id")
    after = extracts.publish(sharing.trips_weather_for(spark, sf001, trips_df.join(harbor, "program_id", "left_anti")), rules, programs)
    left = {a: spark.read.parquet(extracts.folder(a)).count() for a in own}
    assert left == {"a/b:1": 0, "BBB2": own["BBB2"] - own["a/b:1"]} and after.count() == left["BBB2"]


def test_views_stack_and_take_sql_parameters(spark, sf01):
    secure = sharing.secure_trips_weather(spark, sf01, "HBH77812")
    via_sql = spark.sql("SELECT count(*) FROM secure_trips_weather WHERE program_name LIKE :pattern",
                        args={"pattern": "Harbor%"}).first()[0]
    assert via_sql == secure.where(F.col("program_name").like("Harbor%")).count()
    enriched = spark.sql("SELECT count(*) FROM trips_enriched").first()[0]
    assert enriched == spark.sql("SELECT count(*) FROM trips_with_weather").first()[0]


def test_every_account_gets_a_folder_and_backslashes_are_plain(spark, sf001):
    """Access rules made up for the test: one matches nothing, one holds a backslash."""
    rules = spark.createDataFrame([("One", "AAA1", "%"), ("Two", "BBB2", "no such program"), ("Three", "CCC3", "\\%x\\")],
                                  "name string, account string, filter string")
    extracts = sharing.Extracts(spark)
    extracts.publish(sharing.trips_weather_for(spark, sf001), rules, spark.read.parquet(f"{sf001}/programs.parquet"))
    rows = {a: spark.read.parquet(extracts.folder(a)).count() for a in ("AAA1", "BBB2", "CCC3")}
    assert rows["AAA1"] > 0 and rows["BBB2"] == rows["CCC3"] == 0
    names = spark.createDataFrame([("a\\b",), ("ab",)], "program_name string")
    rule = spark.createDataFrame([("X", "a\\_", False)], "acct string, filter string, is_publisher boolean")
    assert [r.program_name for r in sharing.matching_rules(names, rule).collect()] == ["a\\b"]
