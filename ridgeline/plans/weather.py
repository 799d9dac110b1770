"""Weather documents: loading, typed observations, hourly summaries and their join to trips.

Documents stay VARIANT values; typed paths are extracted where a report needs
them.  New York (city id 5128638) is the city the trip reports join to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions import documents as J
from ridgeline.functions.temperature import (kelvin_to_celsius, kelvin_to_fahrenheit,
                                             register_sql_functions)
from ridgeline.functions.temporal import hour_of, period_bounds, within
from ridgeline.plans.trips import enrich
from ridgeline.recovery import statements as S
from ridgeline.recovery.store import Change, TableStore, rows_frame
from ridgeline.session import run_dir
from ridgeline.sources.tables import TABLES, read_lines_table, read_table, settled

NEW_YORK_CITY_ID = 5128638
LOCAL_ZONE = "America/New_York"
# The five cities of the condition cross-tab, as named in the documents.
REPORT_CITIES = [("New York", "nyc_freq"), ("Seattle", "seattle_freq"),
                 ("San Francisco", "san_fran_freq"), ("Miami", "miami_freq"),
                 ("Washington, D. C.", "wash_freq")]


def valid_weather(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc`` is valid JSON, with the document as ``v``."""
    return J.with_valid(docs, "doc", "v")


def weather_loadable(docs: DataFrame) -> DataFrame:
    """Valid documents as the stored weather rows: ``v`` and Eastern wall-clock ``t``."""
    parsed = valid_weather(docs)
    return parsed.select("v", J.to_zone(J.instant_utc("v"), LOCAL_ZONE).alias("t"))


def weather_rejects(docs: DataFrame) -> DataFrame:
    """Invalid documents with file, line and reason, for the quarantine table."""
    return docs.where(F.size(J.valid_values("doc")) == 0).select("file_path", "line_number", "doc", F.lit("invalid JSON").alias("reason"))


def weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a weather load stores, computed straight from the landed documents."""
    return weather_loadable(read_lines_table(spark, data_dir, "weather_docs"))


def load_weather(store: TableStore, docs: DataFrame, table: str = "weather", also: Sequence[Change] = (),
                 query_text: str | None = None) -> str:
    """Append valid documents to ``table`` and invalid ones to ``<table>_rejects`` in one commit with ``also``."""
    changes = []
    for name, rows in ((table, weather_loadable(docs)), (f"{table}_rejects", weather_rejects(docs))):
        changes.append(store.adding(name, [store.write_part(name, rows)], rows.schema))
    return store.commit(query_text or f"copy into {table} from weather documents", [*changes, *also])


def weather_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed weather document into a stored weather table and read it back.

    Invalid documents go to ``weather_rejects`` with their file and line.
    """
    store = TableStore(spark, run_dir(spark, "weather_json_load"))
    load_weather(store, read_lines_table(spark, data_dir, "weather_docs"))
    return store.read("weather")


def weather_stage_query(spark: SparkSession, data_dir: str, prefix: str = "weather/2019/",
                        n: int = 20) -> DataFrame:
    """Preview up to ``n`` valid documents from files under ``prefix`` without loading them."""
    docs = read_lines_table(spark, data_dir, "weather_docs").where(F.col("file_path").startswith(prefix))
    return valid_weather(docs).select("v").limit(n)


def observations(docs: DataFrame, city_id: int | None = NEW_YORK_CITY_ID) -> DataFrame:
    """Typed observations in Celsius from valid documents, first listed condition only."""
    parsed = valid_weather(docs)
    if city_id is not None:
        parsed = parsed.where(J.get("v", "$.city.id", "bigint") == city_id)
    v = F.col("v")
    return parsed.select(
        J.instant_utc(v).alias("observation_time"),
        J.get(v, "$.city.id", "bigint").alias("city_id"),
        J.get(v, "$.city.name").alias("city_name"),
        J.get(v, "$.city.country").alias("country"),
        J.get(v, "$.city.coord.lat", "double").alias("city_lat"),
        J.get(v, "$.city.coord.lon", "double").alias("city_lon"),
        J.get(v, "$.clouds.all", "bigint").alias("clouds"),
        kelvin_to_celsius(J.get(v, "$.main.temp", "double")).alias("temp_avg"),
        kelvin_to_celsius(J.get(v, "$.main.temp_min", "double")).alias("temp_min"),
        kelvin_to_celsius(J.get(v, "$.main.temp_max", "double")).alias("temp_max"),
        J.get(v, "$.weather[0].main").alias("weather"),
        J.get(v, "$.weather[0].description").alias("weather_desc"),
        J.get(v, "$.weather[0].icon").alias("weather_icon"),
        J.get(v, "$.wind.deg", "double").alias("wind_dir"),
        J.get(v, "$.wind.speed", "double").alias("wind_speed"))


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed New York observations, also published as the view ``weather_observations``."""
    df = observations(read_lines_table(spark, data_dir, "weather_docs"))
    df.createOrReplaceTempView("weather_observations")
    return df


def snow_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weather rows for New York whose first listed condition is exactly Snow."""
    rows = weather_rows(spark, data_dir)
    city = J.get("v", "$.city.name")
    cond = J.get("v", "$.weather[0].main")
    return (rows.select("v", "t", city.alias("city"), cond.alias("conditions"))
                .where((F.col("city") == "New York") & (F.col("conditions") == "Snow")))


def conditions_by_city(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """How often each condition was reported in five cities during ``year`` (Eastern time).

    Every element of a document's condition list counts once.
    """
    start, end = period_bounds(year)
    rows = weather_rows(spark, data_dir)
    city = J.get("v", "$.city.name")
    rows = rows.where(city.isin([c for c, _ in REPORT_CITIES]) & within("t", start, end))
    elements = rows.select(city.alias("city"), F.explode(J.array_at("v", "$.weather")).alias("w"))
    elements = elements.select("city", J.get("w", "$.main").alias("conditions"))
    return elements.groupBy("conditions").agg(
        *[F.sum(F.when(F.col("city") == name, 1).otherwise(0)).cast("bigint").alias(alias)
          for name, alias in REPORT_CITIES])


def hourly_summary(rows: DataFrame) -> DataFrame:
    """Hourly New York temperatures (°C, °F) and mean wind from stored weather rows."""
    ny = rows.where(J.get("v", "$.city.id", "bigint") == NEW_YORK_CITY_ID)
    k_avg = J.get("v", "$.main.temp", "double")
    k_min = J.get("v", "$.main.temp_min", "double")
    k_max = J.get("v", "$.main.temp_max", "double")
    hourly = ny.groupBy(hour_of("t").alias("observation_time")).agg(
        F.avg(k_avg).alias("k_avg"), F.min(k_min).alias("k_min"), F.max(k_max).alias("k_max"),
        F.avg(J.get("v", "$.wind.deg", "double")).alias("wind_dir"),
        F.avg(J.get("v", "$.wind.speed", "double")).alias("wind_speed"))
    return hourly.select(
        "observation_time",
        kelvin_to_celsius("k_avg").alias("temp_avg_c"), kelvin_to_celsius("k_min").alias("temp_min_c"),
        kelvin_to_celsius("k_max").alias("temp_max_c"), kelvin_to_fahrenheit("k_avg").alias("temp_avg_f"),
        kelvin_to_fahrenheit("k_min").alias("temp_min_f"), kelvin_to_fahrenheit("k_max").alias("temp_max_f"),
        "wind_dir", "wind_speed")


def hourly_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly New York weather by Eastern wall-clock hour.

    Registers the SQL functions ``degKtoC``/``degKtoF`` and publishes the
    view ``hourly_weather_summary``.
    """
    register_sql_functions(spark)
    df = hourly_summary(weather_rows(spark, data_dir))
    df.createOrReplaceTempView("hourly_weather_summary")
    return df


def trips_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-observation pairs in the same hour, counted per condition.

    Pairing every trip with every observation of its hour multiplies rows.
    Both sides are first counted per hour (and condition), and the pair count
    is the sum of products, which is exact and shuffles only hourly counts.
    """
    obs = (observations(read_lines_table(spark, data_dir, "weather_docs"))
           .where(F.col("weather").isNotNull())
           .groupBy(hour_of("observation_time").alias("hour"), F.col("weather"))
           .agg(F.count(F.lit(1)).alias("n_obs")))
    trips = (read_table(spark, data_dir, "trips")
             .groupBy(hour_of("starttime").alias("hour")).agg(F.count(F.lit(1)).alias("n_trips")))
    return (trips.join(obs, "hour")
                 .groupBy(F.col("weather").alias("conditions"))
                 .agg(F.sum(F.col("n_obs") * F.col("n_trips")).cast("bigint").alias("num_trips"))
                 .orderBy(F.col("num_trips").desc()))


TRIP_WEATHER_COLUMNS = ["starttime", "stoptime", "tripduration", "start_station_name",
                        "start_station_latitude", "start_station_longitude", "end_station_name",
                        "end_station_latitude", "end_station_longitude", "bikeid", "usertype",
                        "birth_year", "gender", "program_name", "observation_time", "temp_avg_c",
                        "temp_min_c", "temp_max_c", "temp_avg_f", "temp_min_f", "temp_max_f",
                        "wind_dir", "wind_speed"]


def with_weather(enriched: DataFrame, summary: DataFrame) -> DataFrame:
    """Enriched trips, times truncated to the hour, left-joined to the hourly summary.

    The summary has one row per hour of history, under 9,000 a year however
    many documents there are, so it is broadcast and trips are not shuffled.
    """
    trips = (enriched.withColumn("starttime", hour_of("starttime"))
                     .withColumn("stoptime", hour_of("stoptime")))
    joined = trips.join(F.broadcast(summary), trips.starttime == summary.observation_time, "left")
    return joined.select(*TRIP_WEATHER_COLUMNS)


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched trip with that hour's New York weather; published as ``trips_with_weather``."""
    enriched = enrich(spark, data_dir, read_table(spark, data_dir, "trips"))
    df = with_weather(enriched, hourly_summary(weather_rows(spark, data_dir)))
    df.createOrReplaceTempView("trips_with_weather")
    return df


def ridership_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean minutes per 5 °C band of the hour's New York mean temperature."""
    df = trips_with_weather(spark, data_dir)
    return (df.groupBy((F.floor(F.col("temp_avg_c") / 5) * 5).cast("bigint").alias("band_c"))
              .agg(F.count(F.lit(1)).alias("num_trips"),
                   (F.avg("tripduration") / 60).alias("avg_duration_mins")))


def weather_doc_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per defect kind; all kinds listed, 0 when unused.

    Defects depend only on the text, so copies are counted first and each
    distinct text is parsed once.
    """
    per_text = read_lines_table(spark, data_dir, "weather_docs").groupBy("doc").agg(F.count(F.lit(1)).alias("n"))
    per_text = per_text.select("n", F.explode_outer(J.valid_values("doc")).alias("v"))
    v = F.col("v")
    valid = v.isNotNull()
    flags = {
        "missing_time": valid & J.absent(v, "$.time"),
        "text_time": valid & (J.value_kind(v, "$.time") == "STRING"),
        "no_conditions": valid & (J.absent(v, "$.weather")
                                  | (F.size(J.array_at(v, "$.weather")) == 0)),
        "missing_wind": valid & J.absent(v, "$.wind"),
        "null_temp": valid & J.absent(v, "$.main.temp"),
    }
    per_text = per_text.select("n", (~valid).alias("invalid_json"), valid.alias("valid"),
                               *[F.coalesce(c, F.lit(False)).alias(k) for k, c in flags.items()])
    names = ["invalid_json", *flags]
    totals = per_text.agg(
        *[F.sum(F.when(F.col(k), F.col("n")).otherwise(0)).alias(k) for k in names],
        F.sum(F.when(F.col("valid"), F.col("n") - 1).otherwise(0)).alias("repeated_doc"))
    issues = [*names, "repeated_doc"]
    totals = totals.select(*[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in issues])
    return totals.unpivot([], issues, "issue", "docs")


def weather_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct valid document text with its copy count and first file.

    Documents are grouped by text before parsing, so each distinct text is
    parsed once.
    """
    docs = read_lines_table(spark, data_dir, "weather_docs")
    grouped = (docs.groupBy("doc").agg(F.count(F.lit(1)).alias("copies"),
                                       F.min("file_path").alias("first_file")))
    parsed = valid_weather(grouped)
    return parsed.select("doc", J.get("v", "$.city.id", "bigint").alias("city_id"),
                         J.instant_utc("v").alias("observation_time"), "copies", "first_file")


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hours without a New York observation between the first and last observed hour.

    The calendar of hours is generated by ``spark.range`` across tasks, and
    observed hours are removed by an anti-join.
    """
    obs = valid_weather(read_lines_table(spark, data_dir, "weather_docs").select("doc"))
    obs = obs.where(J.get("v", "$.city.id", "bigint") == NEW_YORK_CITY_ID)
    hours = (obs.select(hour_of(J.instant_utc("v")).alias("hour"))
                .where(F.col("hour").isNotNull()).distinct())
    bounds = hours.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return hours  # no observed hour at all, so no gap either
    n_hours = int((bounds.hi - bounds.lo).total_seconds() // 3600) + 1
    calendar = spark.range(0, n_hours).select(
        F.timestamp_add("HOUR", F.col("id"), F.lit(bounds.lo).cast("timestamp_ntz")).alias("hour"))
    return calendar.join(hours, "hour", "left_anti")


def weather_dev_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather in a development copy of the data set, check it, then promote it.

    Production tables are stored first; the
    development area gets copies, the weather load
    runs there and is checked against the count of valid documents, then
    production weather is replaced by the development state and the
    development tables are dropped.
    """
    store = TableStore(spark, run_dir(spark, "weather_dev_promote"))
    for name in TABLES:
        store.create_or_replace(f"prod.{name}", read_table(spark, data_dir, name))
    empty = rows_frame(spark, weather_loadable(read_table(spark, data_dir, "weather_docs")).schema, [])
    store.create_or_replace("prod.weather", empty, "create table prod.weather")
    S.clone_database(store, "prod", "dev")
    docs = store.read("dev.weather_docs")
    store.create_or_replace("dev.weather", weather_loadable(docs), "copy into dev.weather")
    expected = valid_weather(docs).count()
    loaded = store.read("dev.weather").count()
    if loaded != expected:
        raise RuntimeError(f"dev weather holds {loaded} rows, expected {expected}")
    S.clone_table(store, "dev.weather", "prod.weather", replace=True)
    S.drop_database(store, "dev")
    return store.read("prod.weather")


def weather_hourly_gaps_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hours without an observation for each city, over the period that all cities together cover."""
    obs = valid_weather(read_lines_table(spark, data_dir, "weather_docs").select("doc"))
    seen = settled(obs.select(J.get("v", "$.city.id", "bigint").alias("city_id"), hour_of(J.instant_utc("v")).alias("hour")).where(
        F.col("city_id").isNotNull() & F.col("hour").isNotNull()).distinct(), "observed-hours")
    period = seen.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    hours = F.sequence(F.lit(period.first).cast("timestamp_ntz"), F.lit(period.last).cast("timestamp_ntz"), F.expr("interval 1 hour"))
    return seen.select("city_id").distinct().select("city_id", F.explode(hours).alias("hour")).join(seen, ["city_id", "hour"], "left_anti")


def trips_last_known_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with the latest New York weather observed by its start, however old.

    Observations are gathered per hour, and each hour also carries the last
    one before it, so a trip finds its weather by an equality on the hour.
    That table has under 9,000 rows a year and is broadcast.
    """
    trips = read_table(spark, data_dir, "trips").select("bikeid", "starttime", "start_station_id", "tripduration")
    v = F.col("v")
    rows = weather_rows(spark, data_dir).where((J.get(v, "$.city.id", "bigint") == NEW_YORK_CITY_ID) & F.col("t").isNotNull())
    times = rows.groupBy("t").agg(F.avg(kelvin_to_celsius(J.get(v, "$.main.temp", "double"))).alias("temp_c"),
                                  F.avg(J.get(v, "$.wind.speed", "double")).alias("wind_speed"))
    observed = times.groupBy(hour_of("t").alias("hour")).agg(F.sort_array(F.collect_list(F.struct("t", "temp_c", "wind_speed"))).alias("seen"))
    hours = trips.select(hour_of("starttime").alias("hour")).distinct().join(observed, "hour", "full")
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", "seen", F.last(F.element_at("seen", -1), ignorenulls=True).over(before).alias("carried"))
    joined = trips.withColumn("hour", hour_of("starttime")).join(F.broadcast(hours), "hour", "left")
    by_then = F.filter("seen", lambda o: o["t"] <= F.col("starttime"))
    known = joined.withColumn("known", F.coalesce(F.get(by_then, F.size(by_then) - 1), F.col("carried")))
    return known.select("bikeid", "starttime", "start_station_id", "tripduration", F.col("known.t").alias("observed_at"),
                        F.col("known.temp_c").alias("temp_c"), F.col("known.wind_speed").alias("wind_speed"))


# Reference SQL (DuckDB).  Valid documents with their UTC and Eastern times.
WEATHER_ROWS_SQL = """
SELECT file_path, line_number, doc,
       timezone('UTC', ts) AS utc_time, timezone('America/New_York', ts) AS t
FROM (SELECT *, CASE json_type(doc, '$.time')
                  WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(doc, '$.time') AS TIMESTAMPTZ)
                  WHEN 'NULL' THEN NULL
                  ELSE to_timestamp(TRY_CAST(json_extract_string(doc, '$.time') AS DOUBLE)) END AS ts
      FROM weather_docs WHERE json_valid(doc))
"""

WEATHER_OBSERVATIONS_SQL = f"""
SELECT utc_time AS observation_time,
       TRY_CAST(json_extract_string(doc, '$.city.id') AS BIGINT) AS city_id,
       json_extract_string(doc, '$.city.name') AS city_name,
       json_extract_string(doc, '$.city.country') AS country,
       TRY_CAST(json_extract_string(doc, '$.city.coord.lat') AS DOUBLE) AS city_lat,
       TRY_CAST(json_extract_string(doc, '$.city.coord.lon') AS DOUBLE) AS city_lon,
       TRY_CAST(json_extract_string(doc, '$.clouds.all') AS BIGINT) AS clouds,
       TRY_CAST(json_extract_string(doc, '$.main.temp') AS DOUBLE) - 273.15 AS temp_avg,
       TRY_CAST(json_extract_string(doc, '$.main.temp_min') AS DOUBLE) - 273.15 AS temp_min,
       TRY_CAST(json_extract_string(doc, '$.main.temp_max') AS DOUBLE) - 273.15 AS temp_max,
       json_extract_string(doc, '$.weather[0].main') AS weather,
       json_extract_string(doc, '$.weather[0].description') AS weather_desc,
       json_extract_string(doc, '$.weather[0].icon') AS weather_icon,
       TRY_CAST(json_extract_string(doc, '$.wind.deg') AS DOUBLE) AS wind_dir,
       TRY_CAST(json_extract_string(doc, '$.wind.speed') AS DOUBLE) AS wind_speed
FROM ({WEATHER_ROWS_SQL})
WHERE TRY_CAST(json_extract_string(doc, '$.city.id') AS BIGINT) = 5128638
"""

CONDITIONS_BY_CITY_SQL = f"""
SELECT json_extract_string(e.value, '$.main') AS conditions,
       CAST(count(*) FILTER (WHERE city = 'New York') AS BIGINT) AS nyc_freq,
       CAST(count(*) FILTER (WHERE city = 'Seattle') AS BIGINT) AS seattle_freq,
       CAST(count(*) FILTER (WHERE city = 'San Francisco') AS BIGINT) AS san_fran_freq,
       CAST(count(*) FILTER (WHERE city = 'Miami') AS BIGINT) AS miami_freq,
       CAST(count(*) FILTER (WHERE city = 'Washington, D. C.') AS BIGINT) AS wash_freq
FROM (SELECT *, json_extract_string(doc, '$.city.name') AS city FROM ({WEATHER_ROWS_SQL})) w,
     json_each(CASE WHEN json_type(w.doc, '$.weather') = 'ARRAY' THEN json_extract(w.doc, '$.weather')
                    ELSE '[]' END) e
WHERE city IN ('New York', 'Seattle', 'San Francisco', 'Miami', 'Washington, D. C.')
  AND t >= TIMESTAMP '2019-01-01' AND t < TIMESTAMP '2020-01-01'
GROUP BY 1
"""

HOURLY_WEATHER_SUMMARY_SQL = f"""
SELECT date_trunc('hour', t) AS observation_time,
       avg(k) - 273.15 AS temp_avg_c, min(kmin) - 273.15 AS temp_min_c, max(kmax) - 273.15 AS temp_max_c,
       (avg(k) - 273.15) * 9 / 5 + 32 AS temp_avg_f, (min(kmin) - 273.15) * 9 / 5 + 32 AS temp_min_f,
       (max(kmax) - 273.15) * 9 / 5 + 32 AS temp_max_f, avg(wd) AS wind_dir, avg(ws) AS wind_speed
FROM (SELECT t, TRY_CAST(json_extract_string(doc, '$.main.temp') AS DOUBLE) AS k,
             TRY_CAST(json_extract_string(doc, '$.main.temp_min') AS DOUBLE) AS kmin,
             TRY_CAST(json_extract_string(doc, '$.main.temp_max') AS DOUBLE) AS kmax,
             TRY_CAST(json_extract_string(doc, '$.wind.deg') AS DOUBLE) AS wd,
             TRY_CAST(json_extract_string(doc, '$.wind.speed') AS DOUBLE) AS ws
      FROM ({WEATHER_ROWS_SQL})
      WHERE TRY_CAST(json_extract_string(doc, '$.city.id') AS BIGINT) = 5128638)
GROUP BY 1
"""

TRIPS_BY_CONDITIONS_SQL = f"""
SELECT o.weather AS conditions, count(*) AS num_trips
FROM trips t JOIN ({WEATHER_OBSERVATIONS_SQL}) o
  ON date_trunc('hour', t.starttime) = date_trunc('hour', o.observation_time)
WHERE o.weather IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC
"""

TRIPS_WITH_WEATHER_SQL = f"""
SELECT date_trunc('hour', t.starttime) AS starttime, date_trunc('hour', t.stoptime) AS stoptime,
       t.tripduration, ss.station_name AS start_station_name, ss.station_latitude AS start_station_latitude,
       ss.station_longitude AS start_station_longitude, es.station_name AS end_station_name,
       es.station_latitude AS end_station_latitude, es.station_longitude AS end_station_longitude,
       t.bikeid, t.usertype, t.birth_year, t.gender, p.program_name,
       w.observation_time, w.temp_avg_c, w.temp_min_c, w.temp_max_c, w.temp_avg_f, w.temp_min_f,
       w.temp_max_f, w.wind_dir, w.wind_speed
FROM trips t
JOIN stations ss ON t.start_station_id = ss.station_id
JOIN stations es ON t.end_station_id = es.station_id
JOIN programs p ON t.program_id = p.program_id
LEFT JOIN ({HOURLY_WEATHER_SUMMARY_SQL}) w ON date_trunc('hour', t.starttime) = w.observation_time
"""

RIDERSHIP_BY_TEMPERATURE_BAND_SQL = f"""
SELECT CAST(floor(temp_avg_c / 5) * 5 AS BIGINT) AS band_c, count(*) AS num_trips,
       avg(tripduration) / 60 AS avg_duration_mins
FROM ({TRIPS_WITH_WEATHER_SQL}) GROUP BY 1
"""

WEATHER_DOC_QUALITY_SQL = """
WITH d AS (SELECT doc, json_valid(doc) AS ok FROM weather_docs),
v AS (SELECT doc FROM d WHERE ok)
SELECT 'invalid_json' AS issue, (SELECT count(*) FROM d WHERE NOT ok) AS docs
UNION ALL SELECT 'missing_time', count(*) FILTER (WHERE coalesce(json_type(doc, '$.time'), 'NULL') = 'NULL') FROM v
UNION ALL SELECT 'text_time', count(*) FILTER (WHERE json_type(doc, '$.time') = 'VARCHAR') FROM v
UNION ALL SELECT 'no_conditions', count(*) FILTER (WHERE coalesce(json_type(doc, '$.weather'), 'NULL') = 'NULL'
                  OR (json_type(doc, '$.weather') = 'ARRAY' AND json_array_length(doc, '$.weather') = 0)) FROM v
UNION ALL SELECT 'missing_wind', count(*) FILTER (WHERE coalesce(json_type(doc, '$.wind'), 'NULL') = 'NULL') FROM v
UNION ALL SELECT 'null_temp', count(*) FILTER (WHERE coalesce(json_type(doc, '$.main.temp'), 'NULL') = 'NULL') FROM v
UNION ALL SELECT 'repeated_doc', (SELECT count(*) FROM v) - (SELECT count(DISTINCT doc) FROM v)
"""

WEATHER_DEDUP_SQL = f"""
SELECT doc, TRY_CAST(json_extract_string(doc, '$.city.id') AS BIGINT) AS city_id,
       any_value(utc_time) AS observation_time, count(*) AS copies, min(file_path) AS first_file
FROM ({WEATHER_ROWS_SQL}) GROUP BY doc
"""

WEATHER_COVERAGE_GAPS_SQL = f"""
WITH h AS (SELECT DISTINCT date_trunc('hour', utc_time) AS hour FROM ({WEATHER_ROWS_SQL})
           WHERE TRY_CAST(json_extract_string(doc, '$.city.id') AS BIGINT) = 5128638 AND utc_time IS NOT NULL)
SELECT g.hour FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h) g
WHERE g.hour NOT IN (SELECT hour FROM h)
"""

WEATHER_HOURLY_GAPS_BY_CITY_SQL = f"""
WITH seen AS (SELECT DISTINCT TRY_CAST(json_extract_string(doc, '$.city.id') AS BIGINT) AS city_id, date_trunc('hour', utc_time) AS hour
              FROM ({WEATHER_ROWS_SQL}) WHERE utc_time IS NOT NULL AND json_extract_string(doc, '$.city.id') IS NOT NULL),
     hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM seen)
SELECT c.city_id, h.hour FROM (SELECT DISTINCT city_id FROM seen) c, hours h
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.city_id = c.city_id AND s.hour = h.hour)
"""

TRIPS_LAST_KNOWN_WEATHER_SQL = f"""
WITH o AS (SELECT t, avg(TRY_CAST(json_extract_string(doc, '$.main.temp') AS DOUBLE) - 273.15) AS temp_c,
                  avg(TRY_CAST(json_extract_string(doc, '$.wind.speed') AS DOUBLE)) AS wind_speed
           FROM ({WEATHER_ROWS_SQL}) WHERE t IS NOT NULL AND TRY_CAST(json_extract_string(doc, '$.city.id') AS BIGINT) = 5128638 GROUP BY t)
SELECT bikeid, starttime, start_station_id, tripduration, o.t AS observed_at, temp_c, wind_speed
FROM trips ASOF LEFT JOIN o ON trips.starttime >= o.t
"""
