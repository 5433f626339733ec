"""Small hand-made inputs with known answers, including the odd cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clicklens.functions.expressions import strict_int
from clicklens.layout import Layout
from clicklens.operators import counts, logistic, profile
from clicklens.operators.features import FitError, fit_preparation

XS = ["x1", "x2"]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(1.0, 0.0, 1), (0.0, 1.0, 0), (1.0, 1.0, 1), (-1.0, 0.0, 0)]
    return spark.createDataFrame(rows, "x1 double, x2 double, label int")


W = [0.5, 1.0, -2.0]


def cols():
    return [F.col(c) for c in XS]


def test_losses(golden):
    mean = golden.transform(lambda d: logistic.log_loss(d, cols(), "label", W, "mean")).collect()[0]
    total = golden.transform(lambda d: logistic.log_loss(d, cols(), "label", W, "sum")).collect()[0]
    assert mean.rows == 4 and mean.loss == pytest.approx(0.462745, abs=1e-6)
    assert total.loss == pytest.approx(1.850981, abs=1e-6)


@pytest.mark.parametrize(
    "penalty,reduction,expected",
    [
        (None, "mean", [0.506123, 1.029561, -1.988999]),
        (None, "sum", [0.524492, 1.118243, -1.955997]),
        ("ridge", "mean", [0.506123, 1.009561, -1.948999]),
        ("lasso", "mean", [0.506123, 1.019561, -1.978999]),
    ],
)
def test_gradient_steps(golden, penalty, reduction, expected):
    out = logistic.gradient_step(golden, cols(), "label", W, 0.1, penalty, 0.1, reduction).orderBy("position").collect()
    assert [r.weight for r in out] == pytest.approx(expected, abs=1e-6)


def test_zero_weights_and_huge_margin(spark):
    df = spark.createDataFrame([(800.0, 0), (0.0, 1)], "x double, label int")
    zero = logistic.log_loss(df, [F.col("x")], "label", [0.0, 0.0]).collect()[0]
    assert zero.loss == pytest.approx(math.log(2))
    pred = logistic.predict_class(df, [F.col("x")], [0.0, 0.0], ["label"]).collect()
    assert all(r.predicted == 1 for r in pred)
    lasso = logistic.gradient_step(df, [F.col("x")], "label", [0.0, 0.0], penalty="lasso").collect()
    assert all(math.isfinite(r.weight) for r in lasso)
    big = logistic.log_loss(df.limit(1), [F.col("x")], "label", [0.0, 1.0]).collect()[0]
    assert big.loss == pytest.approx(800.0)
    p = logistic.score(df, [F.col("x")], [0.0, 1.0], ["label"]).collect()
    assert {r.p for r in p} <= {0.5, 1.0}


def test_bad_label_and_penalty(spark):
    df = spark.createDataFrame([(1.0, 2)], "x double, label int")
    with pytest.raises(Exception, match="label must be 0 or 1"):
        logistic.log_loss(df, [F.col("x")], "label", [0.0, 0.0]).collect()
    with pytest.raises(ValueError, match="unknown penalty"):
        logistic.gradient_step(df, [F.col("x")], "label", [0.0, 0.0], penalty="l3")


def test_strict_int(spark):
    # Made-up field texts covering every malformed shape the parser must reject.
    texts = ["abc", "1.5", "3000000000", "", None, "NaN", "1e3", "７", " 7", "-3", "2147483647", "-2147483648"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(strict_int(F.col("t")).alias("v")).collect()]
    assert got == [None] * 8 + [7, -3, 2147483647, -2147483648]


def test_exact_median_and_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None), (4, 2.0), (None, 3.0)], "a int, d double")
    med = profile.median_numeric_exact(df, ["a"]).collect()[0]
    assert (med.n, med.median) == (4, 2)
    miss = {r.column_name: r.missing for r in profile.missing_counts(df).collect()}
    assert miss == {"a": 1, "d": 2}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0, 3), (1, 3), (2, None), (5, None), (10, None)], "a int, b int")
    h = profile.histogram(df, ["a", "b"], 5).orderBy("column_name", "bin").collect()
    assert [r.n for r in h if r.column_name == "a"] == [2, 1, 1, 0, 1]
    b = [r for r in h if r.column_name == "b"]
    assert [r.n for r in b] == [0, 0, 2, 0, 0] and b[0].bin_lo == 2.5 and b[-1].bin_hi == 3.5


def test_correlation_pairs(spark):
    df = spark.createDataFrame([(1, 2, 5), (2, 4, 5), (3, 7, 5), (None, 9, 5)], "a int, b int, c int")
    r = {(x.col_a, x.col_b): x for x in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("b", "a")].n == 3 and r[("b", "a")].r == pytest.approx(0.993399, abs=1e-6)
    assert r[("c", "a")].r is None


def small_layout():
    return Layout(label="label", numeric=("n",), categorical=("c",), key="id")


def test_null_takes_a_top_slot(spark):
    vals = [None] * 4 + ["a"] * 3 + ["b"] * 2 + ["c"]
    df = spark.createDataFrame([(i, 1, v, i % 2) for i, v in enumerate(vals)], "id long, n int, c string, label int")
    state = fit_preparation(df, small_layout(), top_n=3)
    assert state.keep["c"] == ["a", "b"] and state.modes["c"] == "a"
    got = [r.p for r in df.select(state.processed_category("c").alias("p")).collect()]
    assert got == ["a"] * 7 + ["b"] * 2 + ["rare"]


def test_ties_break_by_value(spark):
    df = spark.createDataFrame([(i, 1, v, 0) for i, v in enumerate(["b", "b", "a", "a"])], "id long, n int, c string, label int")
    assert fit_preparation(df, small_layout(), top_n=1).keep["c"] == ["a"]
    top = counts.top_values(df, ["c"], 2).orderBy("rank").collect()
    assert [r.value for r in top] == ["a", "b"]


def test_unseen_test_value_has_no_indicator(spark):
    train = spark.createDataFrame([(1, 0, "x", 0), (2, 1, "y", 1)], "id long, n int, c string, label int")
    state = fit_preparation(train, small_layout(), top_n=3)
    test = spark.createDataFrame([(3, 1, "z", 0)], "id long, n int, c string, label int")
    feats = state.transform(test, ["id"], "label", scaled=False).collect()[0].features
    assert len(feats) == state.width == 3 and feats[1:] == [0.0, 0.0]


def test_constant_feature_and_deviations(spark):
    df = spark.createDataFrame([(1, 0, "k", 0), (2, 1, "k", 1)], "id long, n int, c string, label int")
    state = fit_preparation(df, small_layout(), top_n=3)
    assert state.stds[0] == 0.5
    scaled = [r.features for r in state.transform(df, ["id"], "label").orderBy("id").collect()]
    assert scaled == [[-1.0, 0.0], [1.0, 0.0]]
    desc = profile.describe_numeric(df, ["n"]).collect()[0]
    assert desc.stddev == pytest.approx(0.707107, abs=1e-6)


def test_real_rare_merges_with_collapsed(spark):
    vals = ["rare"] * 3 + ["a"] * 2 + ["z", "w"]
    df = spark.createDataFrame([(i, 1, v, 0) for i, v in enumerate(vals)], "id long, n int, c string, label int")
    state = fit_preparation(df, small_layout(), top_n=2)
    assert [v[3] for v in state.vocabulary[1:]] == ["a", "rare"]
    assert state.means[2] == pytest.approx(5 / 7)


def test_all_null_column_is_an_error(spark):
    df = spark.createDataFrame([(1, 1, None, 0)], "id long, n int, c string, label int")
    with pytest.raises(FitError, match="c"):
        fit_preparation(df, small_layout())


def test_one_hot_example(spark):
    # The five-row fruit example; levels are sorted.
    rows = [(1, 10, "banana"), (2, 5, "apple"), (3, 20, "orange"), (4, 12, "orange"), (5, 15, "banana")]
    df = spark.createDataFrame(rows, "id long, count int, fruit string").withColumn("label", F.lit(0))
    layout = Layout(label="label", numeric=("count",), categorical=("fruit",), key="id")
    state = fit_preparation(df, layout, top_n=3)
    got = [r.features for r in state.transform(df, ["id"], "label", scaled=False).orderBy("id").collect()]
    assert got == [[10, 0, 1, 0], [5, 1, 0, 0], [20, 0, 0, 1], [12, 0, 0, 1], [15, 0, 1, 0]]


def test_correlation_merge_levels_agree(spark, monkeypatch):
    from clicklens.operators import partials

    rows = [(i % 7, (i * 13) % 11 if i % 5 else None, i % 3) for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    one = {(r.col_a, r.col_b): (r.n, r.r) for r in profile.correlation_matrix(df.coalesce(1), ["a", "b", "c"]).collect()}
    monkeypatch.setattr(partials, "TREE_THRESHOLD", 2)
    many = {(r.col_a, r.col_b): (r.n, r.r) for r in profile.correlation_matrix(df.repartition(12), ["a", "b", "c"]).collect()}
    assert one.keys() == many.keys()
    for key in one:
        assert one[key][0] == many[key][0] and one[key][1] == pytest.approx(many[key][1], abs=1e-12)
