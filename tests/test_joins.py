"""The dimension join equals a plain join, whether the dimension is broadcast or not."""

from __future__ import annotations

import pytest

from ridgeline.operators.joins import join_dimension
from ridgeline.plans import trips
from tests.conftest import normalise


@pytest.mark.parametrize("max_rows", [0, 100])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_dimension_join_equals_plain_join(spark, how, max_rows):
    # Made-up fact rows: key 1 holds most rows, key 9 has no dimension row, and one key is NULL.
    fact = spark.createDataFrame([(1, i) for i in range(60)] + [(2, 0), (3, 1), (9, 2), (None, 3)],
                                 "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "dk long, name string")
    plain = fact.join(dim, fact.k == dim.dk, how)
    split = join_dimension(fact, dim, "k", "dk", how, max_rows=max_rows)
    assert normalise(split.collect()) == normalise(plain.collect())


def test_reports_equal_with_and_without_broadcast(spark, sf01):
    small = trips.enrich(spark, sf01, spark.read.parquet(f"{sf01}/trips.parquet"))
    large = trips.enrich(spark, sf01, spark.read.parquet(f"{sf01}/trips.parquet"), max_rows=0)
    assert normalise(large.collect()) == normalise(small.collect())
