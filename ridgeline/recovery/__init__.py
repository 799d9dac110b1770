"""Versioned tables: every change writes new Parquet data and appends to a change log.

Earlier states stay readable, which gives time travel, restore, undrop and
cheap clones on plain Parquet.
"""
