"""Approximate aggregates against exact counts, flow rank against a dense solver, and the models."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridgeline.plans import analytics


@pytest.fixture(scope="module")
def trips(spark, sf01):
    return spark.read.parquet(f"{sf01}/trips.parquet").collect()


def test_distinct_bikes_within_five_percent(spark, sf01, trips):
    exact = defaultdict(set)
    for t in trips:
        exact[t.starttime.date()].add(t.bikeid)
    got = {r.day: r.bikes for r in analytics.approx_distinct_bikes_daily(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - len(b)) <= 0.05 * len(b) for d, b in exact.items())


def test_quantiles_within_rank_tolerance(spark, sf01, trips):
    per = defaultdict(list)
    for t in trips:
        if t.start_station_id is not None and t.tripduration is not None:
            per[t.start_station_id].append(t.tripduration)
    for r in analytics.approx_duration_quantiles(spark, sf01).collect():
        values = sorted(per[r.start_station_id])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_top_stations_meet_the_share_bounds(spark, sf01, trips):
    n = len(trips)
    counts = Counter(t.start_station_id for t in trips if t.start_station_id is not None)
    got = {r.start_station_id: r.est for r in analytics.approx_top_stations(spark, sf01).collect()}
    assert len(got) <= 200
    assert all(s in got for s, c in counts.items() if c >= 0.01 * n)
    assert all(counts[s] >= 0.005 * n and abs(e - counts[s]) <= 0.001 * n for s, e in got.items())


def test_flow_rank_matches_dense_power_iteration(spark, sf01, trips):
    nodes = sorted({x for t in trips for x in (t.start_station_id, t.end_station_id) if x is not None})
    index = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for t in trips:
        if t.start_station_id is not None and t.end_station_id is not None:
            w[index[t.start_station_id], index[t.end_station_id]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    got = {row.station_id: row.score for row in analytics.station_flow_rank(spark, sf01).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[s] - r[index[s]]) for s in nodes) < 1e-9
