"""The packed trainer against the dense SQL gradient, MLlib, and its laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.functions.expressions import split_of
from clicklens.layout import LOG_LAYOUT
from clicklens.operators import logistic
from clicklens.operators.features import fit_preparation
from clicklens.plans import modeling, training
from clicklens.plans.training import TrainConfig, cache_table, code_groups, full_pass, model_passes, train, train_together, training_table
from clicklens.sources import drops


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    log = spark.read.parquet(f"{sf001}/click_log.parquet")
    is_train = split_of(F.col("impression_id")) == F.lit("train")
    state = fit_preparation(log.filter(is_train))
    table = cache_table(training_table(log, state, is_train, F.col("Label")), state, 12000)
    yield log, is_train, state, table
    table.unpersist()


def dense_gradient(log, is_train, state, w):
    train_rows = log.filter(is_train)
    xs = state.scaled_columns()
    steps = logistic.gradient_step(
        train_rows.select(*[x.alias(f"f{k}") for k, x in enumerate(xs)], F.col("Label")),
        [F.col(f"f{k}") for k in range(len(xs))],
        "Label",
        list(w),
        learning_rate=1.0,
    ).orderBy("position").collect()
    return np.asarray(w) - np.asarray([r.weight for r in steps])


def test_packed_pass_equals_dense_gradient(prepared):
    log, is_train, state, table = prepared
    rng = np.random.default_rng(7)
    w = rng.normal(scale=0.1, size=state.width + 1)
    stats = full_pass(table, state, w)
    packed = stats["grad"] / stats["train_n"]
    assert packed == pytest.approx(dense_gradient(log, is_train, state, w), abs=1e-9)


@pytest.mark.parametrize("top_n", [5, 10])
def test_packed_pass_with_many_indicators(spark, tiny, top_n):
    log = spark.read.parquet(f"{tiny}/click_log.parquet")
    is_train = split_of(F.col("impression_id")) == F.lit("train")
    state = fit_preparation(log.filter(is_train), top_n=top_n)
    w = np.random.default_rng(top_n).normal(scale=0.1, size=state.width + 1)
    stats = full_pass(training_table(log, state, is_train, F.col("Label")), state, w)
    rows = log.filter(is_train).select("Label", state.scaled_features().alias("x")).toPandas()
    x = np.column_stack([np.ones(len(rows)), np.stack(rows.x)])
    dense = x.T @ (1 / (1 + np.exp(-x @ w)) - rows.Label)
    assert stats["grad"] == pytest.approx(dense, abs=1e-7)


def test_rows_cost_a_few_lookups_and_bytes(prepared):
    _, _, state, table = prepared
    block = table.first()
    assert len(code_groups(state)) < len(state.categorical) / 2
    assert len(block.numeric) + len(block.codes) + len(block.label) <= 80 * block.rows


def test_integers_take_as_few_bytes_as_they_need(prepared):
    log, is_train, state, _ = prepared
    narrow = log.withColumns({c: F.lit(1) for c in LOG_LAYOUT.numeric})
    block = training_table(narrow, state, is_train, F.col("Label")).first()
    assert len(block.numeric) <= (2 * block.rows + 8) * len(state.numeric)
    wide = training_table(narrow.withColumn("I0", F.lit(2**31 - 1)), state, is_train, F.col("Label")).first()
    assert wide.widths[0] == 4 and wide.widths[1:] == block.widths[1:]


def test_several_models_share_a_pass(prepared):
    _, _, state, table = prepared
    weights = {k: np.random.default_rng(k).normal(scale=0.1, size=state.width + 1) for k in (3, 8)}
    together = model_passes(table, state, weights)
    for k, w in weights.items():
        alone = full_pass(table, state, w)
        assert together[k].pop("grad") == pytest.approx(alone.pop("grad"), abs=1e-9)
        assert together[k] == pytest.approx(alone)


def test_runs_trained_together_share_their_passes(prepared, monkeypatch):
    _, _, state, table = prepared
    configs = [TrainConfig(steps=4, threshold=0.3), TrainConfig(steps=2, penalty="ridge"), TrainConfig(steps=0)]
    alone = [train(table, state, c) for c in configs]
    passes, count = training.model_passes, []
    monkeypatch.setattr(training, "model_passes", lambda *a: count.append(1) or passes(*a))
    together = train_together(table, state, [lambda shared, c=c: train(shared, state, c) for c in configs])
    assert len(count) == 5
    for a, b in zip(alone, together):
        assert b.weights == pytest.approx(a.weights, abs=1e-9) and b.confusion == a.confusion


def test_other_labels_are_an_error(spark, prepared):
    log, is_train, state, _ = prepared
    bad = log.limit(5).withColumn("Label", F.lit(2))
    with pytest.raises(Exception, match="label must be 0 or 1"):
        training_table(bad, state, is_train, F.col("Label")).collect()


def test_scaled_train_features_are_standard(prepared):
    log, is_train, state, _ = prepared
    rows = np.stack(log.filter(is_train).select(state.scaled_features().alias("x")).toPandas().x)
    deviation = rows.std(axis=0)
    assert np.allclose(rows.mean(axis=0), 0.0, atol=1e-9)
    assert np.allclose(deviation[deviation > 0], 1.0, atol=1e-9)


def test_training_from_text_files(spark, tiny, tmp_path):
    log = spark.read.parquet(f"{tiny}/click_log.parquet")
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in LOG_LAYOUT.text_fields])
    log.select(line).write.text(str(tmp_path / "text"))
    row = modeling.train_text(drops.read_text_files(spark, str(tmp_path / "text")), LOG_LAYOUT, str(tmp_path / "model")).collect()[0]
    assert row.tp + row.fn + row.fp + row.tn == row.test_rows > 0
    assert row.accuracy == pytest.approx((row.tp + row.tn) / row.test_rows)


def test_history_laws(prepared):
    _, _, state, table = prepared
    result = train(table, state, TrainConfig(steps=8, learning_rate=0.1))
    losses = [h[1] for h in result.history]
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:]))
    assert losses[0] < math.log(2)
    assert result.train_rows > 0 and sum(result.confusion.values()) == result.test_rows


def test_partitioning_does_not_change_the_result(prepared):
    _, _, state, table = prepared
    w = np.full(state.width + 1, 0.01)
    a = full_pass(table, state, w)
    b = full_pass(table.repartition(3), state, w)
    assert a["grad"] == pytest.approx(b["grad"], abs=1e-9)
    assert (a["tp"], a["fn"], a["fp"], a["tn"]) == (b["tp"], b["fn"], b["fp"], b["tn"])


def test_bad_config_rejected():
    with pytest.raises(ValueError, match="penalty"):
        TrainConfig(penalty="l3").validate()
    with pytest.raises(ValueError, match="learning_rate"):
        TrainConfig(learning_rate=-0.1).validate()


def test_converged_fit_beats_gradient_descent(spark, sf001, prepared):
    log, is_train, state, table = prepared
    weights = np.asarray([r.weight for r in modeling.fit_logistic_converged(spark, sf001).orderBy("position").collect()])

    def objective(w):
        stats = full_pass(table, state, w)
        return stats["train_loss"] / stats["train_n"] + 0.001 * float(np.sum(w[1:] ** 2))

    gd = train(table, state, TrainConfig(steps=30, learning_rate=0.1, penalty="ridge", reg_param=0.001)).weights
    assert objective(weights) <= objective(gd) + 1e-9
    grad = full_pass(table, state, weights)
    g = grad["grad"] / grad["train_n"]
    g[1:] += 0.002 * weights[1:]
    assert np.max(np.abs(g)) < 1e-4


def test_saved_model_scores_like_memory(spark, sf001, tmp_path):
    state, result = modeling.train_landed(
        spark, sf001, str(tmp_path / "model"), TrainConfig(steps=5, learning_rate=0.1, penalty="ridge", reg_param=0.001)
    )
    loaded_state, loaded_w = modeling.load_model(spark, str(tmp_path / "model"))
    assert loaded_state == state and np.allclose(loaded_w, result.weights)
    requests = spark.read.parquet(f"{sf001}/unlabelled_log.parquet")
    a = modeling.score_rows(requests, state, result.weights, ["impression_id"])
    b = modeling.score_rows(requests, loaded_state, loaded_w, ["impression_id"])
    assert sorted(a.collect()) == sorted(b.collect())
    one = modeling.score_rows(requests.limit(1), state, result.weights, ["impression_id"]).collect()[0]
    assert one.p == {r.impression_id: r.p for r in a.collect()}[one.impression_id]


def test_executor_side_merge_gives_the_same_sums(prepared, monkeypatch):
    from clicklens.operators import partials

    _, _, state, table = prepared
    w = np.full(state.width + 1, 0.02)
    direct = full_pass(table, state, w)
    monkeypatch.setattr(partials, "TREE_THRESHOLD", 2)
    merged = full_pass(table.repartition(9), state, w)
    assert merged["grad"] == pytest.approx(direct["grad"], abs=1e-9)
    assert merged["train_loss"] == pytest.approx(direct["train_loss"], abs=1e-9)
    assert (merged["tp"], merged["tn"], merged["train_n"]) == (direct["tp"], direct["tn"], direct["train_n"])


def test_calibration_by_decile(spark, tiny):
    rows = modeling.calibration_by_decile(spark, tiny).collect()
    current = spark.read.parquet(f"{tiny}/click_log.parquet").select("impression_id").distinct()
    test_rows = current.filter(split_of(F.col("impression_id")) == F.lit("test")).count()
    assert sum(r.rows for r in rows) == test_rows
    assert all(0.0 <= r.mean_p <= 1.0 and 0.0 <= r.ctr <= 1.0 for r in rows)
    means = [r.mean_p for r in sorted(rows, key=lambda r: r.decile)]
    assert means == sorted(means)


def test_every_grid_run_gets_a_row(spark, tiny, tmp_path, monkeypatch):
    from pyspark.errors import PySparkException

    # Made-up runs: a good one, one that breaks down while training, and three with bad settings.
    runs = [(1, 1, 3, 0.1, "ridge"), (2, 1, 7, 0.1, None), (3, 1, 3, 0.1, "rigde"), (4, 0, 3, 0.1, None), (5, 1, 3, -0.1, None)]
    rows = [(i, n, steps, rate, kind, 0.001, "zeros", None, 0.5, None) for i, n, steps, rate, kind in runs]
    schema = "run_id long, top_n int, n_steps int, learning_rate double, reg_type string, reg_param double, init string, seed long, threshold double, note string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "train_runs.parquet"))
    spark.read.parquet(f"{tiny}/click_log.parquet").write.parquet(str(tmp_path / "click_log.parquet"))
    train = modeling.train

    def breaks_down(table, state, config):
        if config.steps == 7:
            raise PySparkException("lost")
        return train(table, state, config)

    monkeypatch.setattr(modeling, "train", breaks_down)
    got = {r.run_id: r for r in modeling.train_grid_runs(spark, str(tmp_path)).collect()}
    assert {k: r.status for k, r in got.items()} == {1: "ok", 2: "failed", 3: "invalid", 4: "invalid", 5: "invalid"}
    assert got[1].accuracy > 0.5 and got[1].error is None and got[2].accuracy is None
    assert [got[k].error.split(":")[0] for k in (3, 4, 5)] == ["reg_type", "top_n", "learning_rate"]


def test_column_types(spark, tiny):
    from clicklens.plans import profiling

    got = [tuple(r) for r in profiling.column_types(spark, tiny).orderBy("position").collect()]
    assert got[:5] == [(0, "impression_id", "bigint"), (1, "event_time", "timestamp"), (2, "ingest_time", "timestamp"), (3, "Label", "int"), (4, "I0", "int")]
    assert len(got) == 43 and got[-1] == (42, "C25", "string")
