"""Run one job from the command line.

    python -m ridgeline JOB DATA_DIR [--out PATH] [--show N] [--master URL]

``--out`` writes the result as Parquet (a new folder); otherwise the first
``--show`` rows are printed.  ``python -m ridgeline --list`` names the jobs.

    python -m ridgeline FILE_JOB FILES_DIR --store STORE_DIR

loads the files of a landing folder that the store has not loaded before, and
reports over everything the store holds.
"""

from __future__ import annotations

import argparse
import sys

from ridgeline.plans import analytics, availability, file_store, loads, logs, models, quality, sharing, trips, warnings, weather
from ridgeline.recovery import jobs as recovery_jobs
from ridgeline.session import get_session

JOBS = {
    "trip_chain_sessions": trips.trip_chain_sessions,
    "trips_last_known_weather": weather.trips_last_known_weather,
    "weather_hourly_gaps_by_city": weather.weather_hourly_gaps_by_city,
    "log_query_shapes": logs.log_query_shapes,
    "station_hourly_availability": availability.station_hourly_availability,
    "station_empty_rank": availability.station_empty_rank,
    "trips_under_way_peak": availability.trips_under_way_peak,
    "trips_under_warnings": warnings.trips_under_warnings,
    "trips_star_load": loads.trips_star_load,
    "hourly_trip_stats": trips.hourly_trip_stats,
    "hourly_trip_stats_wide": trips.hourly_trip_stats_wide,
    "trips_by_weekday": trips.trips_by_weekday,
    "trips_by_month": trips.trips_by_month,
    "top_stations": trips.top_stations,
    "trips_enriched": trips.trips_enriched,
    "trips_by_program": trips.trips_by_program,
    "trips_for_period": trips.trips_for_period,
    "trip_distances": trips.trip_distances,
    "station_flows": trips.station_flows,
    "station_net_flow_daily": trips.station_net_flow_daily,
    "bike_relocations": trips.bike_relocations,
    "table_row_counts": quality.table_row_counts,
    "trip_quality_report": quality.trip_quality_report,
    "duplicate_trip_report": quality.duplicate_trip_report,
    "orphan_station_report": quality.orphan_station_report,
    "weather_json_load": weather.weather_json_load,
    "weather_stage_query": weather.weather_stage_query,
    "weather_observations": weather.weather_observations,
    "snow_observations": weather.snow_observations,
    "conditions_by_city": weather.conditions_by_city,
    "hourly_weather_summary": weather.hourly_weather_summary,
    "trips_by_conditions": weather.trips_by_conditions,
    "trips_with_weather": weather.trips_with_weather,
    "weather_dev_promote": weather.weather_dev_promote,
    "weather_doc_quality": weather.weather_doc_quality,
    "weather_dedup": weather.weather_dedup,
    "weather_coverage_gaps": weather.weather_coverage_gaps,
    "ridership_by_temperature_band": weather.ridership_by_temperature_band,
    "log_landing": logs.log_landing,
    "log_file_validation": logs.log_file_validation,
    "log_export_gzip": logs.log_export_gzip,
    "log_external_table": logs.log_external_table,
    "log_batches": logs.log_batches,
    "log_queries": logs.log_queries,
    "log_query_facts": logs.log_query_facts,
    "session_summary": logs.session_summary,
    "log_facts_for_process": logs.log_facts_for_process,
    "view_usage_summary": logs.view_usage_summary,
    "cache_hit_rates": logs.cache_hit_rates,
    "slow_jobs_top": logs.slow_jobs_top,
    "log_severity_hourly": logs.log_severity_hourly,
    "stage_file_listing": loads.stage_file_listing,
    "trips_csv_load": loads.trips_csv_load,
    "trips_prefix_load": loads.trips_prefix_load,
    "trips_incremental_load": loads.trips_incremental_load,
    "trips_truncate_reload": loads.trips_truncate_reload,
    "partner_accounts": sharing.partner_accounts,
    "secure_trips_weather": sharing.secure_trips_weather,
    "consumer_audit": sharing.consumer_audit,
    "publish_extracts": sharing.publish_extracts,
    "null_program_cleanup": sharing.null_program_cleanup,
    "change_history_lookup": recovery_jobs.change_history_lookup,
    "table_change_counts": recovery_jobs.table_change_counts,
    "compare_versions": recovery_jobs.compare_versions,
    "clone_table": recovery_jobs.clone_table,
    "restore_before_delete": recovery_jobs.restore_before_delete,
    "recover_dropped_table": recovery_jobs.recover_dropped_table,
    "approx_distinct_bikes_daily": analytics.approx_distinct_bikes_daily,
    "approx_duration_quantiles": analytics.approx_duration_quantiles,
    "approx_top_stations": analytics.approx_top_stations,
    "station_flow_rank": analytics.station_flow_rank,
    "station_clusters": models.station_clusters,
    "hourly_demand_model": models.hourly_demand_model,
    "trip_duration_model": models.trip_duration_model,
}

# Jobs over landed files and a store that lasts between runs.
FILE_JOBS = {
    "load_rides_and_weather": file_store.load_rides_and_weather,
    "load_log_sessions": file_store.load_log_sessions,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridgeline", description="Run one ridgeline job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one <table>.parquet per table, or the landing folder")
    parser.add_argument("--store", help="folder of the lasting store, for jobs that load files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, job in (JOBS | FILE_JOBS).items():
            print(f"{name:32s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS | FILE_JOBS or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    if (args.job in FILE_JOBS) != bool(args.store):
        parser.error("--store belongs to the jobs that load files, and they need it")
    spark = get_session(args.master)
    result = FILE_JOBS[args.job](spark, args.data_dir, args.store) if args.store else JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
