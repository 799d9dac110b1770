"""Loading landed trip CSV files into the stored wide trips table.

A landing is one arrival of a file, identified by path, size and
modification time; a file that lands again with a new time is new.  Each
load parses only landings missing from the load history, writes accepted
and rejected lines in one pass, and commits the table, the rejects and the
history rows in a single statement: a load that stops early leaves nothing
counted, and running it again loads exactly the missing landings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridgeline.recovery.store import Change, TableStore
from ridgeline.session import run_dir
from ridgeline.sources.tables import TRIPS_COLUMNS, read_lines_table, read_table, settled, small_dimension
from ridgeline.sources.trip_csv import TRIP_FILES, WIDE_COLUMNS, WIDE_SCHEMA, Dialect, parse_lines

TRIPS_WIDE = "trips_wide"
LOAD_HISTORY = "trips_wide_loads"
REJECTS = "trips_wide_rejects"
UNMATCHED = "unmatched_memberships"
STATION_COLUMNS = ["station_id", "station_name", "station_latitude", "station_longitude"]
LANDING_KEY = ["file_path", "size", "file_modified"]
REJECT_COLUMNS = ["file_path", "file_modified", "line_number", "line", "reason"]


def landings(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """One row per landing: path, modified time, size (UTF-8 bytes plus a newline per line) and lines."""
    if prefix:
        lines = lines.where(F.col("file_path").startswith(prefix))
    return lines.groupBy("file_path", "file_modified").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("size"),
        F.count(F.lit(1)).alias("lines"))


def stage_file_listing(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """The landed trip files with size, modification time and line count."""
    listed = landings(read_lines_table(spark, data_dir, "trip_lines"), prefix)
    return listed.select("file_path", F.col("file_modified").alias("last_modified"), "size", "lines")


def load_trip_lines(store: TableStore, lines: DataFrame, prefix: str | None = None,
                    skip_loaded: bool = True, dialect: Dialect = TRIP_FILES) -> str | None:
    """Load the landings of ``lines`` (under ``prefix``) not yet in the load history.

    Returns the statement id, or None when there was nothing new to load.
    """
    todo = landings(lines, prefix)
    if skip_loaded and store.exists(LOAD_HISTORY):
        todo = todo.join(store.read(LOAD_HISTORY).select(*LANDING_KEY), LANDING_KEY, "left_anti")
    todo = settled(todo, "landings-to-load")
    if todo.isEmpty():
        return None
    selected = lines.join(todo.select("file_path", "file_modified"), ["file_path", "file_modified"], "left_semi")
    where = f" under {prefix}" if prefix else ""
    return store_trip_lines(store, selected, todo, f"copy into {TRIPS_WIDE} from trip files{where}", dialect)


def store_trip_lines(store: TableStore, lines: DataFrame, todo: DataFrame, query_text: str,
                     dialect: Dialect = TRIP_FILES) -> str:
    """Store the parsed ``lines`` of the landings ``todo``, their rejects and the history rows in one statement."""
    parsed = parse_lines(lines, dialect=dialect).select(*REJECT_COLUMNS, *WIDE_COLUMNS, "accepted")
    seen = Observation("trip_lines")
    counted = parsed.observe(seen, F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    batch = store.write_part(f"{TRIPS_WIDE}_batches", counted, partition_by=["accepted"])
    good, bad = ([f"{batch}/accepted={flag}"] if seen.get.get(name) else [] for name, flag in (("good", "true"), ("bad", "false")))
    loaded = store.read_parts(good, parsed.drop("accepted").schema).groupBy("file_path", "file_modified").agg(F.count(F.lit(1)).alias("rows"))
    history = todo.select(*LANDING_KEY).join(loaded, ["file_path", "file_modified"], "left").select(
        *LANDING_KEY, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), F.current_timestamp().alias("loaded_at"))
    return store.commit(query_text, [
        store.adding(TRIPS_WIDE, good, WIDE_SCHEMA),
        store.adding(REJECTS, bad, parsed.select(*REJECT_COLUMNS).schema),
        store.adding(LOAD_HISTORY, [store.write_part(LOAD_HISTORY, history)], history.schema)])


def truncate_trips_wide(store: TableStore) -> str:
    """Empty the table and clear its load history in one statement."""
    return store.commit(f"truncate table {TRIPS_WIDE}", [
        Change(TRIPS_WIDE, WIDE_SCHEMA), Change(LOAD_HISTORY, store.schema_of(LOAD_HISTORY))])


def trips_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing into a new wide trips table; failing lines go to ``trips_wide_rejects``."""
    store = TableStore(spark, run_dir(spark, "trips_csv_load"))
    load_trip_lines(store, read_lines_table(spark, data_dir, "trip_lines"))
    return store.read(TRIPS_WIDE)


def trips_prefix_load(spark: SparkSession, data_dir: str, prefix: str = "trips/2019/") -> DataFrame:
    """Load only landings under ``prefix`` and record them in the load history."""
    store = TableStore(spark, run_dir(spark, "trips_prefix_load"))
    load_trip_lines(store, read_lines_table(spark, data_dir, "trip_lines"), prefix)
    return store.read(TRIPS_WIDE)


def trips_incremental_load(spark: SparkSession, data_dir: str, first_prefix: str = "trips/2019/") -> DataFrame:
    """Load one year, then everything not loaded yet; each landing is loaded once."""
    store = TableStore(spark, run_dir(spark, "trips_incremental_load"))
    lines = read_lines_table(spark, data_dir, "trip_lines")
    load_trip_lines(store, lines, first_prefix)
    load_trip_lines(store, lines)
    return store.read(TRIPS_WIDE)


def trips_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load everything, truncate the table and its history, and load the same files again."""
    store = TableStore(spark, run_dir(spark, "trips_truncate_reload"))
    lines = read_lines_table(spark, data_dir, "trip_lines")
    load_trip_lines(store, lines)
    truncate_trips_wide(store)
    load_trip_lines(store, lines)
    return store.read(TRIPS_WIDE)


def load_star(store: TableStore, programs: DataFrame, stations: DataFrame) -> str:
    """Store narrow ``trips`` and the ``stations`` they use, made from the wide trips, in one statement.

    A trip refers to the program named exactly like its membership type, the
    smallest id where several are; other types are listed in
    ``unmatched_memberships`` with their trips.  Stations that only trips know
    are added with the fullest name and coordinates that trips give for them.
    """
    wide = store.read(TRIPS_WIDE)
    named = programs.where(F.col("program_name").isNotNull()).groupBy("program_name").agg(F.min("program_id").alias("program_id"))
    joined = wide.join(small_dimension(named), F.col("membership_type") == F.col("program_name"), "left")
    narrow = joined.select(*TRIPS_COLUMNS)
    unmatched = joined.where(F.col("program_id").isNull() & F.col("membership_type").isNotNull()).groupBy("membership_type").agg(
        F.count(F.lit(1)).alias("trips"))

    attributes = stations.columns[1:]
    mentions = None
    for role in ("start", "end"):
        given = wide.select(F.col(f"{role}_station_id").alias("station_id"), *(F.col(f"{role}_{c}").alias(c) for c in attributes))
        mentions = given if mentions is None else mentions.unionByName(given)
    known = F.struct(sum(F.col(c).isNotNull().cast("int") for c in attributes).alias("filled"), *attributes)
    added = (mentions.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.max(known).alias("best"))
                     .join(stations.select("station_id"), "station_id", "left_anti")
                     .select("station_id", *(F.col(f"best.{c}").alias(c) for c in attributes)))
    return store.commit("create or replace star schema from trips_wide", [
        Change(name, df.schema, [store.write_part(name, df)])
        for name, df in (("trips", narrow), ("stations", stations.unionByName(added)), (UNMATCHED, unmatched))])


def trips_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide trip files, then store them as narrow trips that refer to programs and stations."""
    store = TableStore(spark, run_dir(spark, "trips_star_load"))
    load_trip_lines(store, read_lines_table(spark, data_dir, "trip_lines"))
    load_star(store, read_table(spark, data_dir, "programs"), read_table(spark, data_dir, "stations").select(*STATION_COLUMNS))
    return store.read("trips")


STAGE_FILE_LISTING_SQL = """
SELECT file_path, file_modified AS last_modified, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS size,
       count(*) AS lines
FROM trip_lines GROUP BY 1, 2
"""
