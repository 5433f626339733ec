"""Models fitted to their minimum, and the jobs that retrain them, against dense NumPy versions."""


import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.functions.expressions import split_of
from clicklens.layout import LOG_LAYOUT
from clicklens.operators import split
from clicklens.operators.features import fit_preparation, fit_preparations
from clicklens.operators.profile import median_numeric_exact
from clicklens.plans import modeling
from clicklens.plans.profiling import click_log
from clicklens.sources.landed import latest_versions


def dense(df, state):
    rows = state.transform(df, [], "Label").collect()
    return np.array([[1.0, *r.features] for r in rows]), np.array([r.label for r in rows])


def mean_loss(x, y, w):
    return np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w)).mean()


def minimum(x, y, penalty):
    """Newton's method on all rows at once, with small steps at first."""
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 2 * penalty)
    ridge[0] = 0
    for k in range(200):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x.T * (p * (1 - p))) @ x / len(y) + np.diag(ridge)
        w = w - min(1, 0.2 + k / 20) * np.linalg.lstsq(curve, x.T @ (p - y) / len(y) + ridge * w, rcond=None)[0]
    return w


def direct_auc(p, y):
    one, zero = p[y == 1][:, None], p[y == 0][None]
    return ((one > zero).sum() + (one == zero).sum() / 2) / (one.size * zero.size)


def test_sample_is_exact_and_does_not_depend_on_order(spark):
    rows = spark.range(30_000)
    for k in (0, 1, 7_001, 30_000):
        picked = {r.id for r in rows.filter(split.exact_sample(rows, k, "id")).collect()}
        again = rows.repartition(7).orderBy(F.rand())
        assert len(picked) == k and {r.id for r in again.filter(split.exact_sample(again, k, "id")).collect()} == picked


def test_field_importance(spark, tiny):
    current = latest_versions(click_log(spark, tiny)).cache()
    is_train = split_of(F.col("impression_id")) == "train"
    got = {r.column_name: r for r in modeling.field_importance(spark, tiny).collect()}
    assert list(got) == list(LOG_LAYOUT.features)
    state = fit_preparation(current.filter(is_train), exact_medians=True)
    x, y = dense(current.filter(is_train), state)
    test_x, test_y = dense(current.filter(~is_train), state)
    whole = mean_loss(test_x, test_y, minimum(x, y, 0.001))
    for name in ("I4", "C7"):
        used = [0, *(v[0] + 1 for v in state.vocabulary if v[2] != name)]
        want = mean_loss(test_x[:, used], test_y, minimum(x[:, used], y, 0.001))
        r = got[name]
        assert r.features == x.shape[1] - len(used)
        assert (r.loss_with, r.loss_without, r.loss_rise) == pytest.approx((whole, want, want - whole), abs=1e-7)


def test_retrain_daily(spark, tiny):
    log = click_log(spark, tiny).toPandas()
    got = {r.event_day.isoformat(): r for r in modeling.retrain_daily(spark, tiny).collect()}
    log["day"] = log.event_time.dt.strftime("%Y-%m-%d")
    last = log.sort_values("ingest_time").groupby("impression_id").tail(1)
    first = log.groupby("impression_id").ingest_time.min()
    for day in sorted(set(log.day)):
        known = log[log.ingest_time < day].sort_values("ingest_time").groupby("impression_id").tail(1)
        test = last[(last.day == day) & (last.impression_id.map(first) >= day)]
        assert (day in got) == bool(len(known) and len(test))
        if day in got:
            r = got[day]
            assert (r.train_rows, r.train_clicks, r.test_rows, r.test_clicks) == (len(known), known.Label.sum(), len(test), test.Label.sum())
    ids = spark.createDataFrame([(int(i),) for i in known.impression_id], "impression_id long")
    late = F.col("ingest_time") < F.lit(day).cast("timestamp")
    train = latest_versions(click_log(spark, tiny).filter(late)).join(ids, "impression_id", "left_semi")
    state = fit_preparation(train, exact_medians=True, skip_empty=True)
    medians = {m.column_name: m.median for m in median_numeric_exact(train, list(LOG_LAYOUT.numeric)).collect()}
    assert state.medians == medians
    w = minimum(*dense(train, state), 0.001)
    tested = spark.createDataFrame([(int(i),) for i in test.impression_id], "impression_id long")
    x, y = dense(latest_versions(click_log(spark, tiny)).join(tested, "impression_id", "left_semi"), state)
    assert got[day].log_loss == pytest.approx(mean_loss(x, y, w), abs=1e-6)
    assert got[day].auc == pytest.approx(direct_auc(x @ w, y), abs=1e-3)


def test_cross_validation(spark, tiny):
    got = modeling.cross_validate_settings(spark, tiny, top_ns=(1, 3), penalties=(0.01, 0.1), folds=2).collect()
    assert [(r.top_n, r.penalty) for r in got] == [(1, 0.1), (1, 0.01), (3, 0.1), (3, 0.01)]
    best = min(got, key=lambda r: r.cv_loss)
    assert [r for r in got if r.chosen] == [best] and [r for r in got if r.test_loss is not None] == [best]
    train = split.train_rows(latest_versions(click_log(spark, tiny)))
    fold = F.conv(F.substring(F.md5(F.concat(F.lit("fold:"), F.col("impression_id").cast("string"))), 1, 8), 16, 10).cast("long") % 2
    total, n = 0.0, 0
    for k in (0, 1):
        state = fit_preparation(train.filter(fold != k), top_n=3, exact_medians=True)
        w = minimum(*dense(train.filter(fold != k), state), 0.1)
        x, y = dense(train.filter(fold == k), state)
        total, n = total + mean_loss(x, y, w) * len(y), n + len(y)
    assert got[2].cv_loss == pytest.approx(total / n, abs=1e-7)


def test_numbers_of_categories_share_a_preparation(spark, tiny):
    train = split.train_rows(click_log(spark, tiny))
    together = fit_preparations(train, [1, 3, 10], exact_medians=True)
    assert together == [fit_preparation(train, top_n=n, exact_medians=True) for n in (1, 3, 10)]


def test_balanced_training(spark, sf001):
    r = modeling.train_evaluate_balanced(spark, sf001).first()
    current = latest_versions(click_log(spark, sf001))
    train = split.train_rows(current)
    assert r.train_clicks == r.train_non_clicks == min(train.filter("Label = 1").count(), train.filter("Label = 0").count())
    assert r.tp + r.fn + r.fp + r.tn == r.test_rows == split.test_rows(current).count()
    assert r.recall == pytest.approx(r.tp / (r.tp + r.fn)) and r.recall > 0.3


def test_summed_history(spark, tiny):
    train = split.train_rows(click_log(spark, tiny))
    x, y = dense(train, fit_preparation(train, exact_medians=True))
    w, s = np.zeros(x.shape[1]), 2 * y - 1
    for r in modeling.train_history_sum(spark, tiny).orderBy("step").collect():
        w = w - 0.8 / len(y) * (x.T @ (-s / (1 + np.exp(s * (x @ w)))))
        assert r.weights == pytest.approx(w, abs=1e-9)
        assert r.loss == pytest.approx(mean_loss(x, y, w) * len(y), rel=1e-9)
    assert r.step == 6
