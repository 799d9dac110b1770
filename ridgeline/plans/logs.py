"""Server log analysis: landing, flattening batch summaries, query facts and session reports.

Records are landed file by file: a file with any body that fails strict
parsing is skipped whole and reported.  Batch-summary records hold jobs,
each with queries; flattening them is two generators per record, and the
per-job numbering is computed with array functions inside the record, so the
facts are built without any shuffle; stored facts are then given dense ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions import documents as J
from ridgeline.functions.temporal import hour_of, whole_seconds_between
from ridgeline.operators.ranking import top_k_ranked
from ridgeline.operators.sequences import numbered, numbered_without
from ridgeline.recovery.store import Change, TableStore, rows_frame
from ridgeline.session import run_dir
from ridgeline.sources import logs as L
from ridgeline.sources.files import write_json_lines
from ridgeline.sources.tables import read_lines_table, settled

BATCH_SUMMARY = "qp-batch-summary"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines_table(spark, data_dir, "log_lines")


# -- reading straight from the files ------------------------------------------------

def batch_records(lines: DataFrame) -> DataFrame:
    """Batch-summary records of valid bodies (invalid bodies ignored, their files not)."""
    recs = L.records(lines)
    return recs.where(J.get("rec", "$.k") == BATCH_SUMMARY)


def log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batch-summary record with its first job's dashboard, sheet and component."""
    rec = F.col("rec")
    return batch_records(_lines(spark, data_dir)).select(
        rec.alias("json"), *L.header_columns(rec),
        *L.owner_columns(J.get(rec, "$.v.jobs[0]", "variant")))


def log_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per compiled query of each job of each batch-summary record."""
    recs = batch_records(_lines(spark, data_dir))
    jobs = recs.select("rec", F.explode(J.array_at("rec", "$.v.jobs")).alias("job"))
    queries = jobs.select("rec", "job", F.explode(J.array_at("job", "$.queries")).alias("q"))
    rec = F.col("rec")
    return queries.select(rec.alias("json"), *L.header_columns(rec), *L.owner_columns(F.col("job")),
                          J.get("q", "$['query-compiled']").alias("query_text"))


def log_severity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per hour, severity and kind, over every valid record."""
    recs = L.records(_lines(spark, data_dir))
    return (recs.groupBy(hour_of(J.get("rec", "$.ts", "timestamp_ntz")).alias("hour"),
                         J.get("rec", "$.sev").alias("sev"), J.get("rec", "$.k").alias("kind"))
                .agg(F.count(F.lit(1)).alias("records")))


def log_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: records, bodies failing strict parsing, and loaded or skipped."""
    return L.file_validation(_lines(spark, data_dir))


# -- landing ------------------------------------------------------------------------

STAGING_TABLE = "stg_logs"
IDS_SCHEMA = T.StructType([T.StructField("max_id", T.LongType())])


def parsed_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored records of ``lines`` with their file, and the files with errors (file_path, ``errors``).

    Bodies are parsed once; errors are counted in what was stored.
    """
    parsed = settled(L.parsed_records(lines), "parsed-log-records")
    return parsed, settled(parsed.where("error").groupBy("file_path").agg(F.count("*").alias("errors")), "skipped-log-files")


def land(lines: DataFrame, first_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """Staging rows and the skipped files (file_path, ``errors``) for one load of ``lines``.

    A file with any error is left out whole.  Ids are dense from ``first_id``
    and the same whenever the result is read.
    """
    parsed, skipped = parsed_files(lines)
    landed = numbered_without(parsed, "id_json", "file_path", skipped, first_id).select(
        "id_json", F.col("rec").alias("log_json"), F.current_timestamp().alias("dts_json"))
    return landed, skipped


def landable(lines: DataFrame) -> DataFrame:
    """``log_json`` of every record that ``land`` keeps, for reports that need no ids."""
    parsed, skipped = parsed_files(lines)
    bad = skipped.select(F.col("file_path").alias("bad"))
    return parsed.join(bad, F.col("file_path").eqNullSafe(F.col("bad")), "left_anti").select(F.col("rec").alias("log_json"))


def next_id(store: TableStore, table: str = STAGING_TABLE) -> int:
    """First id for a new load: one above every id landed before.

    Each load records its largest id in ``<table>_ids`` (one row per load),
    so this reads a handful of rows rather than the staging table.
    """
    ids = f"{table}_ids"
    if not store.exists(ids):
        return 1
    top = store.read(ids).agg(F.max("max_id")).first()[0]
    return 1 if top is None else top + 1


def land_into(store: TableStore, lines: DataFrame, table: str = STAGING_TABLE,
              query_text: str | None = None, also: Callable[[DataFrame], list[Change]] | None = None) -> str:
    """Append one load to the staging table and its skipped files to ``<table>_skipped``, in one commit.

    ``also`` makes further changes from the landed rows, which join that commit.

    The load's largest id is observed while the rows are written and goes to
    ``<table>_ids`` in the same commit.
    """
    spark = lines.sparkSession
    first = next_id(store, table)
    landed, skipped = land(lines, first)
    skipped_part = store.write_part(f"{table}_skipped", skipped)
    seen = Observation("landed_ids")
    landed_part = store.write_part(table, landed.observe(seen, F.max("id_json").alias("max_id")))
    largest = seen.get.get("max_id")
    top = rows_frame(spark, IDS_SCHEMA, [(first - 1 if largest is None else largest,)])
    ids_part = store.write_part(f"{table}_ids", top)
    changes = []
    for name, part, schema in ((table, landed_part, landed.schema), (f"{table}_skipped", skipped_part, skipped.schema),
                               (f"{table}_ids", ids_part, top.schema)):
        changes.append(store.adding(name, [part], schema))
    if also:
        changes += also(store.read_parts([landed_part], landed.schema))
    return store.commit(query_text or f"copy into {table} from log files on_error = skip_file", changes)


def log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every log record into a new staging table and read it back."""
    store = TableStore(spark, run_dir(spark, "log_landing"))
    land_into(store, _lines(spark, data_dir))
    return store.read(STAGING_TABLE)


def log_export_gzip(spark: SparkSession, data_dir: str, files: int = 5) -> DataFrame:
    """Write landed records as gzip JSON lines into at most ``files`` files, then read them back."""
    out = run_dir(spark, "log_export_gzip")
    landed = landable(_lines(spark, data_dir))
    write_json_lines(landed.select(F.to_json("log_json").alias("line")), out, files, "line")
    return spark.read.text(out).select(F.parse_json("value").alias("log_json"))


# -- query facts ----------------------------------------------------------------------

FACT_COLUMNS = ["id", "ts", "date", "time", "pid", "tid", "sev", "req", "sess", "site", "user", "key",
                "elapsed", "elapsed_sum", "job_count", "query_id", "elapsed_query", "view", "sheet",
                "qptype", "cache_hit", "query_subid", "query_uid", "protocol_id", "query_text"]


def query_facts(staged: DataFrame) -> DataFrame:
    """Query-level facts from staging rows (``id_json``, ``log_json``) of batch summaries.

    ``query_subid`` numbers a record's queries within each query id, by job
    then query position: for a job it starts after the queries of earlier
    jobs with the same id, counted from the record's own job list.  A job's
    elapsed time is put on its last query only, so sums over queries count
    it once.
    """
    rec = F.col("log_json")
    summaries = staged.where(J.get(rec, "$.k") == BATCH_SUMMARY)
    jobs = J.array_at(rec, "$.v.jobs")
    job_info = F.transform(jobs, lambda j: F.named_struct(
        F.lit("qid"), J.get(j, "$['query-id']", "bigint"),
        F.lit("nq"), F.coalesce(F.size(J.array_at(j, "$.queries")), F.lit(0))))
    per_job = summaries.select("id_json", "log_json", job_info.alias("info"),
                               F.posexplode(jobs).alias("jpos", "job"))
    qid = J.get("job", "$['query-id']", "bigint")
    earlier_same_id = F.aggregate(
        F.filter(F.slice("info", 1, F.col("jpos")), lambda x: x["qid"].eqNullSafe(qid)),
        F.lit(0), lambda acc, x: acc + x["nq"])
    per_job = per_job.select("id_json", "log_json", "job", qid.alias("query_id"),
                             earlier_same_id.alias("before"),
                             F.size(J.array_at("job", "$.queries")).alias("nq"))
    per_query = per_job.select("*", F.posexplode(J.array_at("job", "$.queries")).alias("qpos", "q"))
    job, q = F.col("job"), F.col("q")
    return per_query.select(
        F.col("id_json").alias("id"),
        *L.header_columns(rec, pid_type="string"),
        J.get(rec, "$.user").alias("user"), J.get(rec, "$.k").alias("key"),
        J.get(rec, "$.v.elapsed", "double").alias("elapsed"),
        J.get(rec, "$.v['elapsed-sum']", "double").alias("elapsed_sum"),
        J.get(rec, "$.v['job-count']", "bigint").alias("job_count"),
        "query_id",
        F.when(F.col("qpos") == F.col("nq") - 1, J.get(job, "$.elapsed", "double"))
         .otherwise(F.lit(0.0)).alias("elapsed_query"),
        *L.owner_columns(job),
        J.get(q, "$['cache-hit']").alias("cache_hit"),
        (F.col("before") + F.col("qpos") + 1).cast("int").alias("query_subid"),
        (F.monotonically_increasing_id() + 1).alias("query_uid"),
        J.get(q, "$['protocol-id']", "bigint").alias("protocol_id"),
        J.get(q, "$['query-compiled']").alias("query_text")).select(*FACT_COLUMNS)


FACT_TABLE = "log_query_facts"


def stored_query_facts(staged: DataFrame, first_uid: int = 1) -> DataFrame:
    """``query_facts``, stored once, with dense ``query_uid`` from ``first_uid``."""
    facts = settled(query_facts(staged).drop("query_uid"), "query-facts")
    return numbered(facts, "query_uid", first_uid).select(*FACT_COLUMNS)


def build_facts(store: TableStore, staging: str = STAGING_TABLE, table: str = FACT_TABLE) -> str:
    """``CREATE OR REPLACE TABLE`` of the query facts from the staging table."""
    return store.create_or_replace(table, stored_query_facts(store.read(staging)),
                                   f"create or replace table {table} as select ... from {staging}")


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, run_dir(spark, "log_query_facts"))
    land_into(store, _lines(spark, data_dir))
    build_facts(store)
    return store.read(FACT_TABLE)


def log_query_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the log files, then store and read back the query-level fact table."""
    return stored_facts(spark, data_dir)


def facts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query facts computed from a landing of the log files, without storing them."""
    return query_facts(landable(_lines(spark, data_dir)).withColumn("id_json", F.monotonically_increasing_id() + 1))


def summarise_sessions(facts: DataFrame) -> DataFrame:
    """Per (user, session): first and last record time and the number of queries."""
    return (facts.groupBy(F.col("user"), F.col("sess").alias("session"))
                 .agg(F.min("ts").alias("start_time"), F.max("ts").alias("end_time"),
                      F.count("query_subid").alias("queries")))


def with_duration(summary: DataFrame) -> DataFrame:
    return summary.select("user", "session", "start_time", "end_time",
                          whole_seconds_between("start_time", "end_time").alias("duration"), "queries")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span in seconds and query count of each user session, busiest first."""
    return with_duration(summarise_sessions(facts_of(spark, data_dir))).orderBy(F.col("queries").desc())


def log_facts_for_process(spark: SparkSession, data_dir: str, pid: str = "13276") -> DataFrame:
    """Query facts written by one server process, matched on the pid text."""
    facts = facts_of(spark, data_dir).where(F.col("pid") == pid)
    return facts.select("ts", "pid", "req", "sess", "user", "query_id", "query_subid", "elapsed_query",
                        "view", "sheet", "cache_hit", "query_text")


def view_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries, total job time and distinct sessions per dashboard and worksheet."""
    facts = facts_of(spark, data_dir)
    return facts.groupBy("view", "sheet").agg(
        F.count(F.lit(1)).alias("queries"), F.sum("elapsed_query").alias("total_elapsed"),
        F.count_distinct("sess").alias("sessions"))


def cache_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of queries answered from cache per dashboard and day."""
    facts = facts_of(spark, data_dir)
    agg = facts.groupBy("view", "date").agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum(F.when(F.col("cache_hit") == "hit", 1).otherwise(0)).cast("bigint").alias("hits"))
    return agg.withColumn("hit_rate", F.col("hits") / F.col("queries"))


def slow_jobs_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` query facts carrying the longest job times, numbered by rank."""
    facts = facts_of(spark, data_dir)
    order = [F.col("elapsed_query").desc_nulls_last(), F.col("ts").asc_nulls_last(),
             F.col("req").asc_nulls_last(), F.col("query_id").asc_nulls_last(),
             F.col("query_subid").asc_nulls_last()]
    ranked = top_k_ranked(facts, k, order)
    return ranked.select("rank", "ts", "req", "query_id", "query_subid", "view", "sheet",
                         "elapsed_query", "query_text")


class ExternalLogTable:
    """Typed columns over log records left in their files, re-listed on ``refresh``.

    ``source`` returns the log lines as currently present (listing the files
    anew each call).  The file list is fixed at each refresh and written to a
    folder of its own, so reads between refreshes see the same files even if
    more arrive.
    """

    def __init__(self, spark: SparkSession, source, root: str):
        self.spark = spark
        self.source = source
        self.root = root
        self.version = 0
        self.refresh()

    def refresh(self) -> None:
        self.version += 1
        path = f"{self.root}/files-{self.version:06d}"
        self.lines = self.source()
        (self.lines.where(F.col("file_path").endswith(".json")).select("file_path").distinct()
             .write.parquet(path))
        self.files = self.spark.read.parquet(path)

    def read(self) -> DataFrame:
        present = self.lines.join(self.files, "file_path", "left_semi")
        rec = F.col("rec")
        return L.records(present).select(F.current_timestamp().alias("timestamp"),
                                         *L.header_columns(rec)[1:])


def log_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the ``*.json`` log files through an external table refreshed now."""
    table = ExternalLogTable(spark, lambda: _lines(spark, data_dir), run_dir(spark, "log_external_table"))
    return table.read()


def query_shape(text: Column) -> Column:
    """The query text with each number, and each list of numbers, as one ``?``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "?"), r"\?(?:,\?)+", "?")


def log_query_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries, cache misses, jobs and job time per query shape; queries that differ only in numbers share one.

    A job's queries are counted inside its record, so only one row per job and
    shape is aggregated and no job's time counts twice.
    """
    landed = landable(_lines(spark, data_dir))
    rec = F.col("log_json")
    jobs = landed.where(J.get(rec, "$.k") == BATCH_SUMMARY).select(F.explode(J.array_at(rec, "$.v.jobs")).alias("job"))
    asked = F.transform(J.array_at("job", "$.queries"), lambda q: F.struct(
        query_shape(J.get(q, "$['query-compiled']")).alias("shape"), (J.get(q, "$['cache-hit']") == "miss").alias("missed")))
    jobs = jobs.select(F.coalesce(J.get("job", "$.elapsed", "double"), F.lit(0.0)).alias("elapsed"),
                       F.filter(asked, lambda q: q["shape"].isNotNull()).alias("asked"))
    per_job = jobs.select("elapsed", "asked", F.explode(F.array_distinct(F.col("asked.shape"))).alias("shape")).select(
        "shape", "elapsed", F.filter("asked", lambda q: q["shape"] == F.col("shape")).alias("same"))
    return per_job.groupBy("shape").agg(
        F.sum(F.size("same")).cast("bigint").alias("queries"), F.sum(F.size(F.filter("same", lambda q: q["missed"]))).cast("bigint").alias("misses"),
        F.count(F.lit(1)).alias("jobs"), F.sum("elapsed").alias("job_time"))
