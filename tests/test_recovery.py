"""Versioned tables: time travel, clone independence, restore, undrop and recovery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import sharing
from ridgeline.recovery import history, jobs
from ridgeline.recovery import statements as S
from tests.conftest import assert_same, normalise


@pytest.fixture(scope="module")
def original(spark, sf01):
    return normalise(spark.read.parquet(f"{sf01}/trips.parquet").collect())


def test_history_lookup_and_counts(spark, sf01, duck):
    assert_same(jobs.change_history_lookup(spark, sf01).collect(), duck.sql(history.CHANGE_HISTORY_LOOKUP_SQL).fetchall())
    assert_same(jobs.table_change_counts(spark, sf01).collect(), duck.sql(history.TABLE_CHANGE_COUNTS_SQL).fetchall())
    oldest = jobs.change_history_lookup(spark, sf01, "session", "0546511678", 5, "update%", newest=False).collect()
    assert len(oldest) <= 1


def test_compare_versions(spark, sf01, duck):
    row = jobs.compare_versions(spark, sf01).first()
    assert row.earlier_table_state == duck.sql("SELECT count(*) FROM trips").fetchall()[0][0]
    assert row.current_table_state == duck.sql(f"SELECT count(*) FROM ({sharing.NULL_PROGRAM_CLEANUP_SQL})").fetchall()[0][0]


def test_clone_restore_and_undrop_return_the_original(spark, sf01, original):
    assert normalise(jobs.clone_table(spark, sf01).collect()) == original
    assert normalise(jobs.restore_before_delete(spark, sf01).collect()) == original
    assert normalise(jobs.recover_dropped_table(spark, sf01).collect()) == original


def test_set_minus_on_variant_columns(spark):
    left = spark.createDataFrame([('{"a":1}',), ('{"b":2}',), ('{"b":2}',)], "j string").select(F.parse_json("j").alias("v"))
    right = spark.createDataFrame([('{"a":1}',)], "j string").select(F.parse_json("j").alias("v"))
    got = [r[0] for r in S.set_minus(left, right).select(F.to_json("v")).collect()]
    assert got == ['{"b":2}']


def test_first_state_outlives_its_source(spark, sf001, tmp_path):
    import shutil
    shutil.copytree(sf001, tmp_path / "data", copy_function=shutil.copyfile)
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    store = sharing.store_trips(spark, str(tmp_path / "data"), "outlive")
    delete_id = sharing.cleanup_null_programs(store, spark.read.parquet(f"{sf001}/programs.parquet"))
    shutil.copyfile(f"{sf001}/stations.parquet", tmp_path / "data" / "trips.parquet")
    assert S.read_before(store, "trips", delete_id).count() == trips.count()
