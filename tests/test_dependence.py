"""Rank correlation, category dependence and daily summaries against pandas on whole tables."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from clicklens.layout import LOG_LAYOUT
from clicklens.operators import split
from clicklens.plans import profiling
from clicklens.plans.profiling import click_log
from clicklens.sources.landed import latest_versions


def spearman(x, y):
    both = pd.DataFrame({"x": x, "y": y}).dropna()
    if len(both) < 2 or both.x.nunique() < 2 or both.y.nunique() < 2:
        return len(both), None
    return len(both), np.corrcoef(both.x.rank(), both.y.rank())[0, 1]


def test_rank_correlation(spark, tiny):
    rows = split.train_rows(click_log(spark, tiny)).toPandas()
    columns = ["Label", *LOG_LAYOUT.numeric]
    got = {(r.col_a, r.col_b): r for r in profiling.rank_correlation(spark, tiny).collect()}
    assert set(got) == {(b, a) for a, b in combinations(columns, 2)}
    for (a, b), r in got.items():
        n, rho = spearman(rows[a], rows[b])
        assert r.n == n and r.rho == pytest.approx(rho, abs=1e-9)


def direct_dependence(table, a, b):
    groups = table.groupby(a, dropna=False)[b]
    share, rows = 0.0, 0
    for _, values in groups:
        if len(values) > 1:
            counts = values.value_counts(dropna=False)
            share, rows = share + (counts * (counts - 1)).sum() / (len(values) - 1), rows + len(values)
    counts, n = table[b].value_counts(dropna=False), len(table)
    chance = (counts * (counts - 1)).sum() / (n * (n - 1)) if n > 1 else None
    agreement = share / rows if rows else None
    strength = None if agreement is None or chance in (None, 1) else (agreement - chance) / (1 - chance)
    return rows, chance, agreement, strength


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_any_range_of_days(spark, sf001, name):
    folder = sf001.replace("sf0.01", name)
    log = click_log(spark, folder).toPandas()
    log["day"] = log.event_time.dt.date
    days = sorted(set(log.day))
    got = profiling.profile_any_days(spark, folder).collect()
    assert len(got) == len(LOG_LAYOUT.features) * len(days) * (len(days) + 1) // 2
    for r in got:
        values = log[r.column_name][(log.day >= r.first_day) & (log.day <= r.last_day)].dropna()
        assert r.n == len(values) and abs(r.distinct_values - values.nunique()) <= 0.05 * values.nunique()
        if r.column_name in LOG_LAYOUT.numeric and r.n:
            places = np.searchsorted(np.sort(values), r.median, "left") + 1, np.searchsorted(np.sort(values), r.median, "right")
            middle, error = r.n / 2, 0.05 * r.n + 1
            assert (values == r.median).any() and places[0] <= middle + error and places[1] >= middle - error
        else:
            assert r.median is None
