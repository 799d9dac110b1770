"""Mined negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ridgeline.llm import hard_negatives


def plain_search(rows: list[tuple]) -> set[tuple]:
    """Every third row is an anchor; tuples of anchor, positive, rank, negative and both scores."""
    good = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, label, vector in good:
        if anchor % 3:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in good if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit[:10], 1)}
    return found


def mined(spark, rows: list[tuple]) -> set[tuple]:
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("clash"))
    found = hard_negatives.mine(table, F.col("vec_id") % 3 == 0).collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


@pytest.mark.parametrize("tile, rows, anchors", [(1 << 21, 8192, 8192), (200, 40, 15)])
def test_same_as_all_pairs(spark, monkeypatch, tile, rows, anchors):
    """Clusters, copies and ties, rows that take no part, and vectors of other lengths."""
    for name, value in {"TILE_SCORES": tile, "SLICE_ROWS": rows, "BLOCK_ANCHORS": anchors}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(rows)
    centres = [[rng.choice([-0.5, 0.25, 0.5]) for _ in range(18)] for _ in range(4)]
    table = [(i, rng.randrange(3), [x + rng.choice([0, 0, 0.125, -0.25]) for x in centres[i % 4]]) for i in range(180)]
    table += [(1000 + i, i % 3, centres[0]) for i in range(40)]
    table += [(300, None, centres[0]), (303, 1, None), (306, 1, [None, 1.0]), (309, 1, [math.nan]), (312, 1, [math.inf]), (None, 1, centres[1]),
              (315, 1, []), (318, 2, [0.5, 0.5]), (321, 7, centres[2])]
    found = mined(spark, table)
    assert len(found) > 1000 and found == plain_search(table)


def test_bounds_leave_rows_out():
    """Short vectors far from an anchor are refused before they are scored."""
    import numpy as np
    far, near = np.full((50, 16), 1.0), np.full((5, 16), 50.0)
    blocks = [hard_negatives.Block(np.arange(len(v)), np.zeros(len(v)), v, [(16, v[:, :1], v[:, :1] * 0)]) for v in (near, np.vstack([far, near]))]
    wanted = np.ones((5, 55), bool)
    kept = hard_negatives._needed(*blocks, np.arange(55), wanted, np.full(5, 30_000.0), np.full(5, np.inf))
    assert kept.tolist() == [50, 51, 52, 53, 54]


def test_no_rows(spark):
    assert mined(spark, []) == set()
