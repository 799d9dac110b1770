"""Joining a large fact table to a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridgeline.sources.tables import DIMENSION_BROADCAST_ROWS, dimension_scan


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner",
                   max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """``fact`` joined to ``dim`` on ``fact_key == dim_key`` (inner or left).

    A dimension of at most ``max_rows`` is broadcast.  A larger one is
    shuffled to, and adaptive execution splits the partitions of hot keys.
    """
    return fact.join(dimension_scan(dim, max_rows), fact[fact_key] == dim[dim_key], how)
