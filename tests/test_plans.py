"""Physical-plan properties: pushdown, pruning, broadcast dimensions, no Python and no cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from ridgeline.plans import analytics, logs, quality, sharing, trips, weather


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


BATCH_JOBS = [
    trips.hourly_trip_stats, trips.hourly_trip_stats_wide, trips.trips_by_weekday, trips.trips_by_month,
    trips.top_stations, trips.trips_enriched, trips.trips_by_program, trips.trips_for_period,
    trips.trip_distances, trips.station_flows, trips.station_net_flow_daily, trips.bike_relocations,
    quality.trip_quality_report, quality.duplicate_trip_report, quality.orphan_station_report,
    weather.weather_observations, weather.conditions_by_city, weather.hourly_weather_summary,
    weather.trips_by_conditions, weather.trips_with_weather, weather.weather_doc_quality, weather.weather_dedup,
    logs.log_batches, logs.log_queries, logs.session_summary, logs.view_usage_summary, logs.cache_hit_rates,
    logs.slow_jobs_top, logs.log_severity_hourly, logs.log_file_validation,
    sharing.secure_trips_weather, sharing.consumer_audit,
    analytics.approx_duration_quantiles, analytics.approx_distinct_bikes_daily,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert node not in text


def test_station_filter_and_columns_reach_the_scan(spark, sf01):
    text = plan_text(trips.hourly_trip_stats(spark, sf01))
    assert "LessThan(start_station_id,200)" in text
    assert "ReadSchema: struct<tripduration:bigint,starttime:timestamp_ntz,start_station_id:bigint,end_station_id:bigint>" in text
    assert "ReadSchema: struct<station_id:bigint,station_latitude:double,station_longitude:double>" in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_period_filter_is_a_pushed_range(spark, sf01):
    text = plan_text(trips.trips_for_period(spark, sf01, month="2018-01"))
    assert "GreaterThanOrEqual(starttime,2018-01-01T00:00)" in text
    assert "LessThan(starttime,2018-02-01T00:00)" in text


def test_pattern_rules_join_by_broadcast_nested_loop(spark, sf01):
    text = plan_text(sharing.secure_trips_weather(spark, sf01, "HBH77812"))
    assert "BroadcastNestedLoopJoin" in text and "BuildRight" in text


def test_query_facts_need_no_shuffle(spark, sf01, tmp_path):
    staged, _ = logs.land(spark.read.parquet(f"{sf01}/log_lines.parquet"))
    staged.write.parquet(str(tmp_path / "staged"))
    facts = logs.query_facts(spark.read.parquet(str(tmp_path / "staged")))
    assert "Exchange" not in plan_text(facts)


def test_windows_over_facts_are_partitioned(spark, sf01):
    text = plan_text(trips.bike_relocations(spark, sf01))
    assert "SinglePartition" not in text
    text = optimized_text(trips.top_stations(spark, sf01))
    assert "GlobalLimit 20" in text


def test_hourly_summary_is_broadcast_at_run_time(spark, sf01):
    df = weather.trips_with_weather(spark, sf01)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "SortMergeJoin" not in final and "BroadcastHashJoin" in final
