"""Approximate profiles hold their stated error bounds against exact answers."""

from __future__ import annotations

from clicklens.plans import profiling
from tests.compare import duck

SPLIT = "CASE WHEN CAST('0x' || substr(md5('2615:' || CAST(impression_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 THEN 'test' ELSE 'train' END"


def train_values(con, column):
    return [
        r[0]
        for r in con.execute(
            f"SELECT {column} FROM click_log WHERE {SPLIT} = 'train' AND {column} IS NOT NULL ORDER BY {column}"
        ).fetchall()
    ]


def test_median_within_rank_bound(spark, sf001):
    con = duck(sf001)
    for row in profiling.median_numeric(spark, sf001).collect():
        values = train_values(con, row.column_name)
        n = len(values)
        assert row.n == n
        assert row.median in values
        lo = values.index(row.median) + 1
        hi = n - values[::-1].index(row.median)
        # Some position the median occupies lies within 0.05 n of n / 2.
        assert lo - 0.05 * n <= n / 2 <= hi + 0.05 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.column_name: r.distinct for r in profiling.distinct_counts(spark, sf001).collect()}
    for r in profiling.approx_distinct_counts(spark, sf001).collect():
        assert abs(r.distinct - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_heavy_hitters(spark, sf001):
    con = duck(sf001)
    n = con.execute(f"SELECT count(*) FROM click_log WHERE {SPLIT} = 'train'").fetchall()[0][0]
    got = {(r.column_name, r.value): r.est_n for r in profiling.approx_top_values(spark, sf001).collect()}
    truth = {(r.column_name, r.value): r.impressions for r in profiling.ctr_by_category(spark, sf001).collect()}
    for key, count in truth.items():
        if count >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert truth[key] >= 0.005 * n
        assert abs(est - truth[key]) <= 0.005 * n
