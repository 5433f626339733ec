"""Operators against brute-force answers on generated rows, including a key that holds a third of them."""

from __future__ import annotations

import numpy as np
import pytest

from clicklens.operators import counts, profile
from clicklens.sources import landed


def test_exact_median_across_buckets(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate(
        [rng.integers(-2_000_000_000, 2_000_000_000, 300), rng.integers(-5, 5, 200), rng.integers(65_000, 70_000, 150)]
    )
    rows = [(int(v), int(v) % 97 if i % 4 else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    got = {r.column_name: (r.n, r.median) for r in profile.median_numeric_exact(df, ["a", "b"]).collect()}
    for name, col in (("a", [r[0] for r in rows]), ("b", [r[1] for r in rows if r[1] is not None])):
        ordered = sorted(col)
        n = len(ordered)
        assert got[name] == (n, ordered[(n + 1) // 2 - 1])


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: id 7 holds a third of them, the rest spread over many ids and values.
    rng = np.random.default_rng(5)
    n = 3000
    ids = np.where(np.arange(n) % 3 == 0, 7, rng.integers(100, 900, n))
    cats = np.where(np.arange(n) % 3 == 0, "hot", np.char.add("v", rng.integers(0, 400, n).astype(str)))
    times = rng.integers(0, 10_000, n)
    rows = [(int(i), int(t), str(c), int(t) % 2) for i, t, c in zip(ids, times, cats)]
    return rows, spark.createDataFrame(rows, "impression_id long, ingest_time long, C0 string, Label int").repartition(6)


def test_heavy_hitters_with_a_hot_value(skewed):
    rows, df = skewed
    n = len(rows)
    truth: dict = {}
    for r in rows:
        truth[r[2]] = truth.get(r[2], 0) + 1
    got = {r.value: r.est_n for r in profile.approx_top_values(df, ["C0"], 0.01).collect()}
    for value, count in truth.items():
        if count >= 0.01 * n:
            assert got.get(value) == count
    assert all(truth[v] >= 0.005 * n for v in got)


def test_latest_version_with_a_hot_id(skewed):
    rows, df = skewed
    best: dict = {}
    for r in rows:
        if r[0] not in best or r[1] > best[r[0]][1]:
            best[r[0]] = r
    got = {r.impression_id: r.ingest_time for r in landed.latest_versions(df).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_top_values_with_ties_and_a_hot_value(skewed):
    rows, df = skewed
    truth: dict = {}
    for r in rows:
        truth[r[2]] = truth.get(r[2], 0) + 1
    expected = sorted(truth.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:5]
    got = [(r.value, r.n) for r in counts.top_values(df, ["C0"], 5).orderBy("rank").collect()]
    assert got == expected
