"""Recovery jobs over a stored trips table: compare, clone, restore and undrop.

Each job stores the given trips as the first state of a new store,
runs the changes through logged statements, then recovers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.plans.sharing import store_trips, cleanup_null_programs
from ridgeline.recovery import statements as S
from ridgeline.recovery.history import change_counts, find_statement
from ridgeline.recovery.store import TableDroppedError
from ridgeline.sources.tables import read_table


def change_history_lookup(spark: SparkSession, data_dir: str, scope: str = "user",
                          value: str = "LOADER_SVC", n: int = 100, pattern: str = "delete%",
                          newest: bool = True) -> DataFrame:
    """The newest (or oldest) statement matching ``pattern`` among a user's or session's last ``n``."""
    column = {"user": "user_name", "session": "session_id"}[scope]
    return find_statement(read_table(spark, data_dir, "statement_history"), column, value, n, pattern, newest)


def table_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements and last change per table and statement kind."""
    return change_counts(read_table(spark, data_dir, "statement_history"))


def _cleaned_store(spark: SparkSession, data_dir: str, job: str):
    store = store_trips(spark, data_dir, job)
    delete_id = cleanup_null_programs(store, read_table(spark, data_dir, "programs"))
    return store, delete_id


def find_delete(store) -> str:
    """The cleanup delete: newest statement matching 'delete%' among the user's last 100."""
    found = find_statement(store.history(), "user_name", store.user_name, 100, "delete%", newest=True).first()
    if found is None:
        raise LookupError("no delete statement in recent history")
    return found.query_id


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips row count beside its count before the cleanup delete."""
    store, _ = _cleaned_store(spark, data_dir, "compare_versions")
    delete_id = find_delete(store)
    now = store.read("trips").select(F.lit(1).alias("now"), F.lit(0).alias("then"))
    then = S.read_before(store, "trips", delete_id).select(F.lit(0).alias("now"), F.lit(1).alias("then"))
    return now.unionByName(then).agg(F.sum("now").cast("bigint").alias("current_table_state"),
                                     F.sum("then").cast("bigint").alias("earlier_table_state"))


def clone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """An independent copy of trips as it was before the cleanup delete."""
    store, delete_id = _cleaned_store(spark, data_dir, "clone_table")
    S.clone_table(store, "trips", "trips_before_cleanup", before_query_id=delete_id)
    return store.read("trips_before_cleanup")


def restore_before_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone trips as before the cleanup, swap the clone in, drop the swapped-out table."""
    store, _ = _cleaned_store(spark, data_dir, "restore_before_delete")
    delete_id = find_delete(store)
    S.clone_table(store, "trips", "trips_restored", before_query_id=delete_id)
    S.swap_tables(store, "trips", "trips_restored")
    S.drop_table(store, "trips_restored")
    return store.read("trips")


def recover_dropped_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trips, confirm reads fail while it is dropped, undrop it and read it back."""
    store = store_trips(spark, data_dir, "recover_dropped_table")
    S.drop_table(store, "trips")
    try:
        store.read("trips")
    except TableDroppedError:
        pass
    else:
        raise RuntimeError("a dropped table was readable")
    S.undrop_table(store, "trips")
    return store.read("trips")
