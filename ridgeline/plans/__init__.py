"""End-to-end report and maintenance jobs, one function per job.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
dataset per table, and returns a DataFrame.
"""
