"""Governed publishing: per-account row filters, column masks and partner extracts.

An account sees the trips-with-weather rows whose program name matches one
of its rules' LIKE patterns; every account but the publisher sees station
names only as MD5 pseudonyms.  The rules table is tiny, so pattern matching
compares each program name with each rule once; trips then meet the result on
the program name, without a shuffle.  A Spark view is not a security boundary, so partners receive
written extracts, one folder per account.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.functions.masking import redact
from ridgeline.plans.trips import enrich
from ridgeline.plans.weather import HOURLY_WEATHER_SUMMARY_SQL, hourly_summary, weather_rows, with_weather
from ridgeline.recovery import statements as S
from ridgeline.recovery.store import TableStore, rows_frame
from ridgeline.session import run_dir
from ridgeline.sources.tables import read_table, small_dimension

PUBLISHER_RULE_NAME = "Publisher Account"
DEFAULT_ACCOUNT = "HBH77812"
SECURE_COLUMNS = ["acct", "program_name", "starttime_hr", "start_station_name", "end_station_name",
                  "temp_avg_c", "temp_avg_f", "wind_speed"]


def partner_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account codes of each partner name, sorted; empty when all are NULL."""
    rules = read_table(spark, data_dir, "access_rules")
    return rules.groupBy("name").agg(F.array_sort(F.collect_set("account")).alias("accounts"))


def account_rules(rules: DataFrame) -> DataFrame:
    """Usable rules (account, filter) with a flag for accounts holding a publisher rule."""
    usable = rules.where(F.col("account").isNotNull())
    publishers = (usable.where(F.col("name") == PUBLISHER_RULE_NAME)
                        .select(F.col("account").alias("pub_account")).distinct())
    flagged = usable.join(publishers, usable.account == publishers.pub_account, "left")
    return flagged.select(F.col("account").alias("acct"), "filter",
                          F.col("pub_account").isNotNull().alias("is_publisher"))


def matching_rules(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of ``names`` with each rule whose pattern its program name matches; only ``%`` and ``_`` are special."""
    pattern = F.replace(F.col("filter"), F.lit("\\"), F.lit("\\\\"))
    return names.join(small_dimension(rules), F.like(F.col("program_name"), pattern), "inner")


def apply_policies(trips_weather: DataFrame, rules: DataFrame, programs: DataFrame) -> DataFrame:
    """Pair each row with each rule it passes; mask station names for non-publishers.

    A NULL program name or filter matches nothing, so an account without a
    matching rule sees no rows, and overlapping rules repeat a row.
    """
    allowed = matching_rules(programs.select("program_name").distinct(), rules)
    paired = trips_weather.join(small_dimension(allowed), "program_name")

    def shown(col: str) -> F.Column:
        return F.when(F.col("is_publisher"), F.col(col)).otherwise(redact(col)).alias(col)
    return paired.select("acct", "program_name", F.col("starttime").alias("starttime_hr"),
                         shown("start_station_name"), shown("end_station_name"),
                         "temp_avg_c", "temp_avg_f", "wind_speed")


def trips_weather_for(spark: SparkSession, data_dir: str, trips: DataFrame | None = None) -> DataFrame:
    trips = read_table(spark, data_dir, "trips") if trips is None else trips
    return with_weather(enrich(spark, data_dir, trips), hourly_summary(weather_rows(spark, data_dir)))


def secure_trips_weather(spark: SparkSession, data_dir: str, acct: str = DEFAULT_ACCOUNT) -> DataFrame:
    """Trips with hourly weather as account ``acct`` may see them; also the view ``secure_trips_weather``.

    The view stacks on ``trips_with_weather``, which stacks on
    ``trips_enriched``: filtering and masking sit on top of the shared joins.
    """
    rules = account_rules(read_table(spark, data_dir, "access_rules")).where(F.col("acct") == acct)
    enrich(spark, data_dir, read_table(spark, data_dir, "trips")).createOrReplaceTempView("trips_enriched")
    with_weather(spark.table("trips_enriched"),
                 hourly_summary(weather_rows(spark, data_dir))).createOrReplaceTempView("trips_with_weather")
    df = apply_policies(spark.table("trips_with_weather"), rules, read_table(spark, data_dir, "programs"))
    df.createOrReplaceTempView("secure_trips_weather")
    return df


def consumer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each account would see, per program, busiest first.

    The hourly weather join keeps one row per enriched trip, so it cannot
    change the counts; trips are counted per program name first and only
    those counts meet the rules, instead of every trip row.
    """
    trips = read_table(spark, data_dir, "trips")
    per_program = (enrich(spark, data_dir, trips).groupBy("program_name")
                   .agg(F.count(F.lit(1)).alias("n")))
    rules = account_rules(read_table(spark, data_dir, "access_rules"))
    paired = matching_rules(per_program, rules)
    return (paired.groupBy("program_name", "acct").agg(F.sum("n").alias("num_trips"))
                  .orderBy(F.col("num_trips").desc()))


class Extracts:
    """Partner extracts, one folder per account, that can be published again and again in place.

    The folder is made for this object.  Publishing replaces what the object
    published before, so an account's folder keeps its name and never holds
    rows of an earlier state.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = run_dir(spark, "partner_extracts")

    def folder(self, acct: str) -> str:
        """The account's folder, its name escaped as Spark escapes partition values."""
        return f"{self.path}/acct=" + re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", acct)

    def publish(self, trips_weather: DataFrame, rules: DataFrame, programs: DataFrame) -> DataFrame:
        """Write every account's extract in one Spark job and return all of them as written.

        Rows are written from the tasks that produced them, with no
        repartition by account: the publisher sees everything and would
        otherwise be one task.  Accounts that see nothing get an empty extract.
        """
        usable = account_rules(rules)
        extracts = apply_policies(trips_weather, usable, programs)
        extracts.write.mode("overwrite").partitionBy("acct").parquet(self.path)
        written = self.spark.read.schema(extracts.schema).parquet(self.path)
        nothing = rows_frame(self.spark, T.StructType([f for f in extracts.schema if f.name != "acct"]), [])
        for account in usable.select("acct").distinct().join(written.select("acct").distinct(), "acct", "left_anti").collect():
            nothing.write.parquet(self.folder(account.acct))
        return written.select(*SECURE_COLUMNS)


def publish_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's filtered and masked extract and read all of them back."""
    return Extracts(spark).publish(trips_weather_for(spark, data_dir), read_table(spark, data_dir, "access_rules"),
                                   read_table(spark, data_dir, "programs"))


CLEANUP_STATEMENT = "delete from trips where program_id in (select program_id from programs where program_name is null)"


def store_trips(spark: SparkSession, data_dir: str, job: str) -> TableStore:
    """A new store whose ``trips`` table starts as the given trips, so that state outlives the files they came from."""
    store = TableStore(spark, run_dir(spark, job))
    store.create_or_replace("trips", read_table(spark, data_dir, "trips"), "create table trips")
    return store


def cleanup_null_programs(store: TableStore, programs: DataFrame) -> str:
    """Delete trips of programs without a name; NULL or unknown program ids stay."""
    unnamed = programs.where(F.col("program_name").isNull()).select("program_id")
    return S.delete_where_key_in(store, "trips", "program_id", unnamed, CLEANUP_STATEMENT)


def null_program_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete trips of unnamed programs, log it, republish the extracts, and return trips."""
    store = store_trips(spark, data_dir, "null_program_cleanup")
    cleanup_null_programs(store, read_table(spark, data_dir, "programs"))
    Extracts(spark).publish(trips_weather_for(spark, data_dir, store.read("trips")),
                            read_table(spark, data_dir, "access_rules"), read_table(spark, data_dir, "programs"))
    return store.read("trips")


PARTNER_ACCOUNTS_SQL = """
SELECT name, coalesce(list_sort(list_distinct(list(account) FILTER (WHERE account IS NOT NULL))), []) AS accounts
FROM access_rules GROUP BY name
"""

CONSUMER_AUDIT_SQL = """
SELECT p.program_name, r.account AS acct, count(*) AS num_trips
FROM trips t
JOIN stations ss ON t.start_station_id = ss.station_id
JOIN stations es ON t.end_station_id = es.station_id
JOIN programs p ON t.program_id = p.program_id
JOIN access_rules r ON r.account IS NOT NULL AND p.program_name LIKE r.filter
GROUP BY 1, 2 ORDER BY 3 DESC
"""

NULL_PROGRAM_CLEANUP_SQL = """
SELECT * FROM trips
WHERE program_id IS NULL OR program_id NOT IN (SELECT program_id FROM programs WHERE program_name IS NULL)
"""

SECURE_TRIPS_WEATHER_SQL_TEMPLATE = """
SELECT r.account AS acct, p.program_name, date_trunc('hour', t.starttime) AS starttime_hr,
       CASE WHEN pub.account IS NOT NULL THEN ss.station_name ELSE 'REDACTED (' || md5(ss.station_name) || ')' END
         AS start_station_name,
       CASE WHEN pub.account IS NOT NULL THEN es.station_name ELSE 'REDACTED (' || md5(es.station_name) || ')' END
         AS end_station_name,
       w.temp_avg_c, w.temp_avg_f, w.wind_speed
FROM trips t
JOIN stations ss ON t.start_station_id = ss.station_id
JOIN stations es ON t.end_station_id = es.station_id
JOIN programs p ON t.program_id = p.program_id
JOIN access_rules r ON r.account = '{acct}' AND p.program_name LIKE r.filter
LEFT JOIN (SELECT DISTINCT account FROM access_rules WHERE name = 'Publisher Account') pub ON pub.account = r.account
LEFT JOIN ({summary}) w ON date_trunc('hour', t.starttime) = w.observation_time
"""

SECURE_TRIPS_WEATHER_SQL = SECURE_TRIPS_WEATHER_SQL_TEMPLATE.format(acct=DEFAULT_ACCOUNT,
                                                                     summary=HOURLY_WEATHER_SUMMARY_SQL)
