"""Loading landed files into a store that lasts between runs, and reports from what it holds.

A run compares the files in the landing folder with the load history in the
store and reads only those that are new: a file is known by its path, size
and modification time.  Rows, rejects and history are committed together, so
a run that stops early is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.plans.loads import LANDING_KEY, LOAD_HISTORY, TRIPS_WIDE, store_trip_lines
from ridgeline.plans.logs import FACT_TABLE, STAGING_TABLE, land_into, stored_query_facts, summarise_sessions, with_duration
from ridgeline.plans.weather import hourly_summary, load_weather
from ridgeline.functions.temporal import hour_of
from ridgeline.recovery.store import Change, TableStore
from ridgeline.sources.files import for_many_files, list_landings, read_landed_lines
from ridgeline.sources.logs import file_bodies
from ridgeline.sources.tables import settled
from ridgeline.sources.trip_csv import TRIP_FILES, Dialect

WEATHER_HISTORY = "weather_loads"
LOG_HISTORY = "log_loads"


def new_landings(store: TableStore, files: str, folder: str, history: str) -> tuple[DataFrame, list[str]]:
    """The files under ``folder`` that ``history`` lacks, as landings and as the paths to read."""
    with for_many_files(store.spark):
        found = list_landings(store.spark, files, folder)
        if store.exists(history):
            found = found.join(store.read(history).select(*LANDING_KEY), LANDING_KEY, "left_anti")
        found = settled(found, "new-files")
    return found, [row.path for row in found.select("path").collect()]


def _recorded(store: TableStore, history: str, landings: DataFrame) -> Change:
    rows = landings.select(*LANDING_KEY, F.current_timestamp().alias("loaded_at"))
    return store.adding(history, [store.write_part(history, rows)], rows.schema)


def load_trip_files(store: TableStore, files: str, folder: str = "trips", dialect: Dialect = TRIP_FILES) -> str | None:
    """Load new trip CSV files, written as ``dialect`` says; None when there are none."""
    landings, paths = new_landings(store, files, folder, LOAD_HISTORY)
    if not paths:
        return None
    lines = read_landed_lines(store.spark, paths, files, dialect.line_end)
    return store_trip_lines(store, lines, landings, f"copy into {TRIPS_WIDE} from {folder}", dialect)


def load_weather_files(store: TableStore, files: str, folder: str = "weather") -> str | None:
    """Load new weather files of one JSON document a line; None when there are none."""
    landings, paths = new_landings(store, files, folder, WEATHER_HISTORY)
    if not paths:
        return None
    docs = settled(read_landed_lines(store.spark, paths, files).withColumnRenamed("line", "doc"), "landed-documents")
    return load_weather(store, docs, also=[_recorded(store, WEATHER_HISTORY, landings)])


def load_log_files(store: TableStore, files: str, folder: str = "logs") -> str | None:
    """Land new server log files, skipping those with errors, and add their query facts; None when there are none."""
    landings, paths = new_landings(store, files, folder, LOG_HISTORY)
    if not paths:
        return None
    bodies = settled(file_bodies(read_landed_lines(store.spark, paths, files)), "landed-log-bodies")

    def facts(landed: DataFrame) -> list[Change]:
        last = store.read(FACT_TABLE).agg(F.max("query_uid")).first()[0] if store.exists(FACT_TABLE) else None
        rows = stored_query_facts(landed, (last or 0) + 1)
        return [store.adding(FACT_TABLE, [store.write_part(FACT_TABLE, rows)], rows.schema), _recorded(store, LOG_HISTORY, landings)]

    return land_into(store, bodies, STAGING_TABLE, f"copy into {STAGING_TABLE} from {folder} on_error = skip_file", facts)


def hourly_report(store: TableStore) -> DataFrame:
    """Rides and mean minutes per hour with New York's weather, from the stored tables."""
    rides = store.read(TRIPS_WIDE).groupBy(hour_of("starttime").alias("hour")).agg(
        F.count(F.lit(1)).alias("num_trips"), (F.avg("tripduration") / 60).alias("avg_duration_mins"))
    weather = hourly_summary(store.read("weather")).select(F.col("observation_time").alias("hour"), "temp_avg_c", "wind_speed")
    return rides.join(weather, "hour", "left")


def session_report(store: TableStore) -> DataFrame:
    """Span in seconds and query count of each user session, busiest first, from the stored facts."""
    return with_duration(summarise_sessions(store.read(FACT_TABLE))).orderBy(F.col("queries").desc())


def load_rides_and_weather(spark: SparkSession, files: str, root: str) -> DataFrame:
    """Load the new trip and weather files under ``files`` into the store at ``root`` and report by hour."""
    store = TableStore(spark, root)
    load_trip_files(store, files)
    load_weather_files(store, files)
    return hourly_report(store)


def load_log_sessions(spark: SparkSession, files: str, root: str) -> DataFrame:
    """Load the new log files under ``files`` into the store at ``root`` and summarise all sessions it holds."""
    store = TableStore(spark, root)
    load_log_files(store, files)
    return session_report(store)
