"""Logistic-regression jobs: scoring with given weights, training, evaluation, scoring requests."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.expressions import event_day, seeded_bucket, split_of
from clicklens.functions.logistic import sigmoid
from clicklens.layout import LOG_LAYOUT, SPLIT_SEED, Layout
from clicklens.operators import logistic, metrics, split
from clicklens.operators.counts import unpivot_values
from clicklens.operators.features import PreparedState, fit_preparation, fit_preparations
from clicklens.plans.profiling import click_log
from clicklens.plans.solver import fit_to_minimum, sharpen
from clicklens.plans.training import TrainConfig, TrainResult, cache_table, train, train_together, training_table
from clicklens.session import run_dir
from clicklens.sources import drops, landed
from clicklens.sources.tables import read_table, stored

# Weights used when none are given for the raw-counter model: the bias first,
# then one weight per integer field I0..I12.
DEFAULT_WEIGHTS = (-1.0, 0.05, 0.001, 0.0, 0.02, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)

# The published training settings: 500 steps, rate 0.1, ridge 0.001, top 3 categories.
PUBLISHED = TrainConfig(steps=500, learning_rate=0.1, penalty="ridge", reg_param=0.001, init="zeros")

ROW_KEYS = ("impression_id", "ingest_time")


# ---------------------------------------------------------------- given weights


def _xs(layout: Layout) -> list[Column]:
    return logistic.zero_filled(layout.numeric)


def predict_probability(
    spark: SparkSession, folder: str, weights: Sequence[float] = DEFAULT_WEIGHTS, layout: Layout = LOG_LAYOUT
) -> DataFrame:
    """Linear score and click probability of every click-log row."""
    return logistic.score(click_log(spark, folder), _xs(layout), weights, ROW_KEYS)


def log_loss_mean(
    spark: SparkSession, folder: str, weights: Sequence[float] = DEFAULT_WEIGHTS, layout: Layout = LOG_LAYOUT
) -> DataFrame:
    """Mean logistic loss over every click-log row."""
    return logistic.log_loss(click_log(spark, folder), _xs(layout), layout.label, weights, "mean")


def log_loss_sum(
    spark: SparkSession, folder: str, weights: Sequence[float] = DEFAULT_WEIGHTS, layout: Layout = LOG_LAYOUT
) -> DataFrame:
    """Summed logistic loss (labels read as -1/+1) over every click-log row."""
    return logistic.log_loss(click_log(spark, folder), _xs(layout), layout.label, weights, "sum")


def gradient_step(
    spark: SparkSession,
    folder: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    learning_rate: float = 0.1,
    penalty: str | None = None,
    reg_param: float = 0.1,
    reduction: str = "mean",
    layout: Layout = LOG_LAYOUT,
) -> DataFrame:
    """One full-batch step on every click-log row; rows ``(position, weight)``."""
    return logistic.gradient_step(
        click_log(spark, folder), _xs(layout), layout.label, weights, learning_rate, penalty, reg_param, reduction
    )


def gradient_step_sum(spark: SparkSession, folder: str) -> DataFrame:
    """One step with the summed gradient."""
    return gradient_step(spark, folder, reduction="sum")


def gradient_step_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """One step with an L2 penalty on the non-bias weights."""
    return gradient_step(spark, folder, penalty="ridge")


def gradient_step_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """One step with an L1 subgradient penalty on the non-bias weights."""
    return gradient_step(spark, folder, penalty="lasso")


def predict_class(
    spark: SparkSession,
    folder: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    threshold: float = 0.5,
    layout: Layout = LOG_LAYOUT,
) -> DataFrame:
    """Probability and predicted class of every click-log row."""
    return logistic.predict_class(click_log(spark, folder), _xs(layout), weights, ROW_KEYS, threshold)


def confusion_matrix(
    spark: SparkSession,
    folder: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    threshold: float = 0.5,
    layout: Layout = LOG_LAYOUT,
) -> DataFrame:
    """tp, fn, fp, tn of the given weights on the test split."""
    test = split.test_rows(click_log(spark, folder), layout)
    scored = logistic.predict_class(test, _xs(layout), weights, [layout.label], threshold)
    return metrics.confusion_counts(scored, F.col(layout.label), F.col("predicted"))


def classification_metrics(
    spark: SparkSession,
    folder: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    threshold: float = 0.5,
    layout: Layout = LOG_LAYOUT,
) -> DataFrame:
    """Confusion counts plus accuracy, precision, recall and F1 on the test split."""
    return metrics.with_metrics(confusion_matrix(spark, folder, weights, threshold, layout))


# ---------------------------------------------------------------- trained models


def model_score(state: PreparedState, weights: Sequence[float]) -> Column:
    """``z`` of a trained model over the standardized features, JVM-side."""
    z = F.lit(float(weights[0]))
    for w, x in zip(weights[1:], state.scaled_columns()):
        if w != 0.0:
            z = z + F.lit(float(w)) * x
    return z


def score_rows(df: DataFrame, state: PreparedState, weights: Sequence[float], keep: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """``keep`` columns plus ``p`` and ``predicted`` of a trained model."""
    p = sigmoid(model_score(state, weights))
    return df.select(*keep, p.alias("p")).withColumn("predicted", (F.col("p") >= F.lit(threshold)).cast("int"))


def model_frame(spark: SparkSession, state: PreparedState, weights: Sequence[float]) -> DataFrame:
    """``(position, feature, weight)``: position 0 is the bias, k >= 1 the vocabulary feature k-1."""
    names = ["bias", *state.feature_names]
    rows = [(i, n, float(w)) for i, (n, w) in enumerate(zip(names, weights))]
    return spark.createDataFrame(rows, "position int, feature string, weight double")


def save_model(spark: SparkSession, path: str, state: PreparedState, result: TrainResult, config: TrainConfig) -> None:
    """Write the weights with feature names, the fitted state, the loss history and test metrics."""
    state.save(spark, f"{path}/state")
    model_frame(spark, state, result.weights).coalesce(1).write.mode("overwrite").parquet(f"{path}/model")
    spark.createDataFrame(
        result.history or [], "step int, train_loss double, test_loss double, weights array<double>"
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/history")
    m = metrics.metrics_from_counts(**result.confusion)
    spark.createDataFrame(
        [(result.train_rows, result.test_rows, m["tp"], m["fn"], m["fp"], m["tn"], m["accuracy"], m["precision"], m["recall"], m["f1"])],
        METRICS_SCHEMA,
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/metrics")


def load_model(spark: SparkSession, path: str) -> tuple[PreparedState, np.ndarray]:
    """Read back a saved fitted state and weight vector."""
    state = PreparedState.load(spark, f"{path}/state")
    rows = spark.read.parquet(f"{path}/model").orderBy("position").collect()
    return state, np.asarray([r.weight for r in rows])


METRICS_SCHEMA = (
    "train_rows bigint, test_rows bigint, tp bigint, fn bigint, fp bigint, tn bigint, "
    "accuracy double, precision double, recall double, f1 double"
)


def current_impressions(spark: SparkSession, folder: str, out: str, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Write the latest version of every impression once and read it back (cuts the lineage)."""
    landed.latest_versions(click_log(spark, folder), layout).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def expected_rows(state: PreparedState) -> int:
    """Rows of both splits, estimated from the fitted train rows and the 80/20 split."""
    return int(state.train_rows / 0.8) + 1


def fit_and_train(
    labelled: DataFrame, is_train: Column, config: TrainConfig, top_n: int = 3, layout: Layout = LOG_LAYOUT
) -> tuple[PreparedState, TrainResult]:
    """Fit the preparation on the train rows, then run the configured training."""
    config.validate()
    state = fit_preparation(labelled.filter(is_train), layout, top_n)
    table = cache_table(
        training_table(labelled, state, is_train, F.col(layout.label)), state, expected_rows(state)
    )
    try:
        result = train(table, state, config)
    finally:
        table.unpersist()
    return state, result


def train_landed(
    spark: SparkSession, folder: str, out: str, config: TrainConfig = PUBLISHED, top_n: int = 3, layout: Layout = LOG_LAYOUT
) -> tuple[PreparedState, TrainResult]:
    """Train on the current version of every impression, split by the impression rule."""
    current = current_impressions(spark, folder, f"{out}/current", layout)
    is_train = split_of(F.col(layout.key)) == F.lit("train")
    state, result = fit_and_train(current, is_train, config, top_n, layout)
    save_model(spark, out, state, result, config)
    return state, result


def train_evaluate_landed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train with the published settings on current impressions; one row of test metrics."""
    out = out or run_dir(spark, "landed-model")
    train_landed(spark, folder, out)
    return spark.read.parquet(f"{out}/metrics")


def model_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The trained landed model as saved: one named weight per position, bias first."""
    out = out or run_dir(spark, "landed-model")
    train_landed(spark, folder, out)
    return spark.read.parquet(f"{out}/model")


def score_unlabelled(spark: SparkSession, folder: str, out: str | None = None, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Score every scoring request with the model trained on the landed log."""
    out = out or run_dir(spark, "scores")
    train_landed(spark, folder, f"{out}/model")
    state, weights = load_model(spark, f"{out}/model")
    requests = read_table(spark, folder, "unlabelled_log")
    score_rows(requests, state, weights, [layout.key]).write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def train_history(
    spark: SparkSession, folder: str, config: TrainConfig | None = None, layout: Layout = LOG_LAYOUT
) -> DataFrame:
    """Losses and weights after each of 20 plain steps on the prepared click log."""
    config = config or TrainConfig(steps=20, learning_rate=0.1, penalty=None, init="zeros")
    log = click_log(spark, folder)
    is_train = split_of(F.col(layout.key)) == F.lit("train")
    _, result = fit_and_train(log, is_train, config, 3, layout)
    return spark.createDataFrame(
        result.history, "step int, train_loss double, test_loss double, weights array<double>"
    )


def train_history_sum(spark: SparkSession, folder: str, steps: int = 6, rate: float = 0.8, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Summed loss and weights after each step with the summed gradient, at ``rate`` over the number of train rows.

    A step with the summed gradient at that rate is a step with the mean
    gradient at ``rate``.
    """
    train_df = split.train_rows(click_log(spark, folder), layout)
    state = fit_preparation(train_df, layout, exact_medians=True)
    table = cache_table(training_table(train_df, state, F.lit(True), F.col(layout.label)), state, state.train_rows)
    try:
        result = train(table, state, TrainConfig(steps=steps, learning_rate=rate))
    finally:
        table.unpersist()
    rows = [(step, loss * result.train_rows, weights) for step, loss, _, weights in result.history]
    return spark.createDataFrame(rows, "step int, loss double, weights array<double>")


def train_evaluate_balanced(spark: SparkSession, folder: str, out: str | None = None, layout: Layout = LOG_LAYOUT, seed: int = SPLIT_SEED) -> DataFrame:
    """Train with the published settings on as many non-clicks as clicks; metrics of the whole test split.

    All train rows of the rarer label are used and an exact, seeded random
    choice of as many others.
    """
    out = out or run_dir(spark, "balanced-model")
    current = current_impressions(spark, folder, f"{out}/current", layout)
    label, is_train = F.col(layout.label), split_of(F.col(layout.key)) == "train"
    counts = {r[0]: r["count"] for r in current.filter(is_train).groupBy(logistic.checked_label(label)).count().collect()}
    k = min(counts.get(0, 0), counts.get(1, 0))
    if not k:
        raise ValueError(f"train needs rows of both labels, got {counts}")
    chosen = F.lit(False)
    for value in (0, 1):
        rows = current.filter(is_train & (label == value))
        chosen = chosen | ((label == value) & (split.exact_sample(rows, k, layout.key, seed) if counts[value] > k else F.lit(True)))
    state, result = fit_and_train(current.filter(~is_train | chosen), is_train, PUBLISHED, 3, layout)
    save_model(spark, out, state, result, PUBLISHED)
    metric_columns = ("tp", "fn", "fp", "tn", "accuracy", "precision", "recall", "f1")
    return spark.read.parquet(f"{out}/metrics").select(F.lit(k).cast("long").alias("train_clicks"), F.lit(k).cast("long").alias("train_non_clicks"), "test_rows", *metric_columns)


DAILY_SCHEMA = "event_day date, train_rows long, train_clicks long, test_rows long, test_clicks long, log_loss double, auc double"


def retrain_daily(spark: SparkSession, folder: str, out: str | None = None, layout: Layout = LOG_LAYOUT, penalty: float = 0.001) -> DataFrame:
    """A model per UTC day, trained on what had landed when the day began and tested on the day's new impressions.

    Trains on the latest version of each impression that landed before the day,
    so later landings never change the day's model.  Each model is fitted to
    its ridge minimum.  Weights and fitted preparation of every day are written
    below ``out``.
    """
    out = out or run_dir(spark, "daily-models")
    log = click_log(spark, folder)
    first_seen = log.groupBy(F.col(layout.key).alias("_id")).agg(F.min(layout.version).alias("_first_seen"))
    current = landed.latest_versions(log, layout).join(first_seen, F.col(layout.key).eqNullSafe(F.col("_id"))).drop("_id")
    current = stored(current.withColumn("_day", event_day(F.col(layout.event_time))), "current-impressions")
    label, results = F.col(layout.label), []
    for day in sorted(r[0] for r in current.select("_day").distinct().collect()):
        midnight = F.timestamp_micros(F.unix_date(F.lit(day)).cast("long") * 86_400_000_000)
        test = current.filter((F.col("_day") == F.lit(day)) & (F.col("_first_seen") >= midnight)).select(*log.columns)
        known = landed.latest_versions(log.filter(F.col(layout.version) < midnight), layout)
        rows = stored(known.withColumn("_train", F.lit(True)).unionByName(test.withColumn("_train", F.lit(False))), "daily-rows")
        n = {(r[0], r[1]): r["count"] for r in rows.groupBy("_train", logistic.checked_label(label)).count().collect()}
        clicks, others, test_clicks, test_others = (n.get(k, 0) for k in ((True, 1), (True, 0), (False, 1), (False, 0)))
        if not clicks + others or not test_clicks + test_others:
            continue
        loss = area = None
        if clicks and others:
            state = fit_preparation(rows.filter("_train"), layout, exact_medians=True, skip_empty=True)
            table = cache_table(training_table(rows, state, F.col("_train"), label), state, clicks + others + test_clicks + test_others)
            try:
                fit = fit_to_minimum(table, state, [penalty])[0]
            finally:
                table.unpersist()
            state.save(spark, f"{out}/day={day}/state")
            model_frame(spark, state, fit.weights).coalesce(1).write.mode("overwrite").parquet(f"{out}/day={day}/model")
            loss = float(fit.test_loss)
            area = metrics.auc(stored(score_rows(rows.filter("not _train"), state, fit.weights, [layout.label]), "daily-scores"), "p", layout.label)
        results.append((day, clicks + others, clicks, test_clicks + test_others, test_clicks, loss, area))
    return spark.createDataFrame(results, DAILY_SCHEMA)


def field_importance(spark: SparkSession, folder: str, layout: Layout = LOG_LAYOUT, penalty: float = 0.001) -> DataFrame:
    """How much worse the model predicts the test split when it is fitted again without each field.

    All models are fitted to their ridge minimum in the same passes.
    """
    current = stored(landed.latest_versions(click_log(spark, folder), layout), "current-impressions")
    is_train, label = split_of(F.col(layout.key)) == "train", F.col(layout.label)
    seen = {r[0] for r in current.filter(is_train).select(logistic.checked_label(label)).distinct().collect()}
    if seen != {0, 1}:
        raise ValueError(f"train needs rows of both labels, got {sorted(seen)}")
    state = fit_preparation(current.filter(is_train), layout, exact_medians=True, skip_empty=True)
    table = cache_table(training_table(current, state, is_train, label), state, expected_rows(state))
    used = [c for c in layout.features if c in {*state.numeric, *state.categorical}]
    try:
        whole, *rest = fit_to_minimum(table, state, [penalty] * (len(used) + 1), [(), *((c,) for c in used)])
    finally:
        table.unpersist()
    losses = {c: fit.test_loss for c, fit in zip(used, rest)}
    size = lambda c: sum(v[2] == c for v in state.vocabulary)
    number = lambda x: None if x is None else float(x)
    rows = [(c, size(c), number(whole.test_loss), number(losses.get(c, whole.test_loss))) for c in layout.features]
    found = spark.createDataFrame(rows, "column_name string, features int, loss_with double, loss_without double")
    return found.withColumn("loss_rise", F.col("loss_without") - F.col("loss_with"))


def cross_validate_settings(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    top_ns: Sequence[int] = (1, 3, 10),
    penalties: Sequence[float] = (0.1, 0.01, 0.001),
    folds: int = 5,
    layout: Layout = LOG_LAYOUT,
) -> DataFrame:
    """Mean loss of every setting over train rows scored by models that have not seen them, and the best one's test loss.

    Impressions are dealt to folds by a hash of their id.  Preparation and model
    are fitted anew without each fold; values are counted once for all folds, all
    numbers of categories share the passes of the preparation, the penalties those of the model, and
    the other folds' models start from those of the first.  Ties go to fewer
    categories, then to the larger penalty.  The chosen model is fitted
    on all train rows and written below ``out``.
    """
    out = out or run_dir(spark, "chosen-model")
    current = stored(landed.latest_versions(click_log(spark, folder), layout), "current-impressions")
    is_train, label = split_of(F.col(layout.key)) == "train", F.col(layout.label)
    train_df = current.filter(is_train).withColumn("_fold", seeded_bucket(F.col(layout.key), "fold", folds).cast("int"))
    train_df = stored(train_df, "folds")
    seen = {(r[0], r[1]) for r in train_df.select("_fold", logistic.checked_label(label)).distinct().collect()}
    for k in range(folds):
        if {y for fold, y in seen if fold != k} != {0, 1}:
            raise ValueError(f"the rows to fit on without fold {k} need both labels")

    by_fold = [F.count_if(F.col("_fold") == k).alias(f"n{k}") for k in range(folds)]
    by_fold = stored(unpivot_values(train_df, layout.categorical, ["_fold"]).groupBy("column_name", "value").agg(*by_fold), "fold-counts")

    def counts(without: int | None = None) -> DataFrame:
        n = sum((F.col(f"n{k}") for k in range(folds) if k != without), F.lit(0)).cast("long")
        return by_fold.select("column_name", "value", n.alias("n")).filter("n > 0")

    fitted: dict[int, tuple] = {}  # the first fold's models by number of categories, where the next ones start

    def fits(rows: DataFrame, fitting: Column, state: PreparedState, some: Sequence[float]):
        start = fitted.get(state.top_n)
        table = cache_table(training_table(rows, state, fitting, label), state, expected_rows(state))
        try:
            found = fit_to_minimum(table, state, some, start=start and (start[0], [f for f in start[1] if f.penalty in some]))
            if not start:
                sharpen(table, state, found)
                fitted[state.top_n] = state, found
            return found
        finally:
            table.unpersist()

    loss = dict.fromkeys(((n, p) for n in sorted(top_ns) for p in sorted(penalties, reverse=True)), 0.0)
    rows = 0
    for k in range(folds):
        fitting = F.col("_fold") != k
        for state in fit_preparations(train_df.filter(fitting), top_ns, layout, exact_medians=True, skip_empty=True, counts=counts(k)):
            found = fits(train_df, fitting, state, penalties)
            for penalty, fit in zip(penalties, found):
                loss[state.top_n, penalty] += (fit.test_loss or 0.0) * fit.test_rows
        rows += found[0].test_rows
    best = min(loss, key=loss.get)
    state = fit_preparation(current.filter(is_train), layout, best[0], exact_medians=True, skip_empty=True, counts=counts())
    (fit,) = fits(current, is_train, state, [best[1]])
    state.save(spark, f"{out}/state")
    model_frame(spark, state, fit.weights).coalesce(1).write.mode("overwrite").parquet(f"{out}/model")
    test_loss = None if fit.test_loss is None else float(fit.test_loss)
    found = [(n, p, float(total / rows), (n, p) == best, test_loss if (n, p) == best else None) for (n, p), total in loss.items()]
    return spark.createDataFrame(found, "top_n int, penalty double, cv_loss double, chosen boolean, test_loss double")


def train_evaluate(spark: SparkSession, folder: str, out: str | None = None, seed: int = SPLIT_SEED) -> DataFrame:
    """The main job on the landed text drops of a folder; see ``train_text``."""
    layout = Layout.from_schema_table(read_table(spark, folder, "log_schema"))
    return train_text(read_table(spark, folder, "log_lines"), layout, out or run_dir(spark, "text-model"), seed)


def train_text(lines: DataFrame, layout: Layout, out: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Train and evaluate on text lines, landed in a table or read with ``drops.read_text_files``.

    Parse and validate the latest copy of every delivered file (writing the
    typed rows and the quarantine), split the rows 80/20 by a seeded hash of
    (file, line), fit the preparation on train, train 500 ridge steps from
    seeded normal weights, and write the model, loss history and test metrics.
    """
    spark = lines.sparkSession
    rows = drops.write_ingested(lines, layout, out)
    key = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    is_train = split_of(key, seed) == F.lit("train")
    config = TrainConfig(steps=500, learning_rate=0.1, penalty="ridge", reg_param=0.001, init="normal", seed=seed)
    state, result = fit_and_train(rows, is_train, config, 3, layout)
    save_model(spark, out, state, result, config)
    return spark.read.parquet(f"{out}/metrics")


def train_text_files(spark: SparkSession, path: str, layout: Layout, out: str | None = None) -> DataFrame:
    """Train and evaluate on a folder of text files, or on one file; see ``train_text``."""
    return train_text(drops.read_text_files(spark, path), layout, out or run_dir(spark, "text-model"))


def fit_logistic_converged(
    spark: SparkSession, folder: str, penalty: str = "ridge", reg_param: float = 0.001, layout: Layout = LOG_LAYOUT
) -> DataFrame:
    """Penalised logistic regression solved to convergence on the prepared train rows.

    The objective is the mean loss plus ``reg_param * sum(w^2)`` (ridge) or
    ``reg_param * sum(|w|)`` (lasso) over the non-bias weights.  Ridge models
    are fitted on the packed training table, the others with MLlib.  MLlib's
    penalty is ``regParam * (alpha |w|_1 + (1 - alpha) / 2 |w|^2)`` on the
    features as given (``standardization=False``), hence ``regParam = 2 *
    reg_param`` for ridge.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    logistic.check_penalty(penalty)
    log = click_log(spark, folder)
    train_df = split.train_rows(log, layout)
    state = fit_preparation(train_df, layout, 3)
    label = F.col(layout.label)
    if penalty == "ridge" and reg_param > 0 and train_df.select(label).distinct().count() == 2:
        table = cache_table(training_table(train_df, state, F.lit(True), label), state, state.train_rows)
        try:
            return model_frame(spark, state, fit_to_minimum(table, state, [reg_param])[0].weights)
        finally:
            table.unpersist()
    data = train_df.select(
        array_to_vector(state.scaled_features()).alias("features"), F.col(layout.label).cast("double").alias("label")
    )
    if penalty == "ridge":
        reg, alpha = 2.0 * reg_param, 0.0
    elif penalty == "lasso":
        reg, alpha = reg_param, 1.0
    else:
        reg, alpha = 0.0, 0.0
    lr = LogisticRegression(
        maxIter=2000, regParam=reg, elasticNetParam=alpha, tol=1e-12, standardization=False, fitIntercept=True
    )
    fitted = lr.fit(data)
    if fitted.summary.totalIterations >= lr.getMaxIter():
        raise RuntimeError(f"the solver did not converge within {lr.getMaxIter()} iterations")
    weights = [float(fitted.intercept), *[float(v) for v in fitted.coefficients.toArray()]]
    return model_frame(spark, state, weights)


GRID_RESULT_SCHEMA = "run_id bigint, status string, error string, accuracy double, precision double, recall double, f1 double"


def run_config_error(run) -> str | None:
    """Why a configuration row cannot run, naming the bad field; None when valid."""
    if run.reg_type not in (None, "ridge", "lasso"):
        return f"reg_type: unknown penalty {run.reg_type!r}"
    if run.top_n is None or run.top_n < 1:
        return f"top_n: must be at least 1, got {run.top_n}"
    if run.n_steps is None or run.n_steps < 0:
        return f"n_steps: must be at least 0, got {run.n_steps}"
    if run.learning_rate is None or not run.learning_rate > 0:
        return f"learning_rate: must be positive, got {run.learning_rate}"
    if run.init not in ("zeros", "normal"):
        return f"init: must be 'zeros' or 'normal', got {run.init!r}"
    return None


def train_grid_runs(spark: SparkSession, folder: str, out: str | None = None, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Train and evaluate one model per configuration row; invalid rows are reported, not run.

    The current-impressions table is written once.  All runs with the same
    ``top_n`` share the fitted state, the cached training table and every pass
    over it.  A run that fails for another reason than its settings gets the
    status ``failed`` and does not stop the others.
    """
    out = out or run_dir(spark, "grid")
    runs = read_table(spark, folder, "train_runs").orderBy("top_n", "run_id").collect()
    current = current_impressions(spark, folder, f"{out}/current", layout)
    is_train = split_of(F.col(layout.key)) == F.lit("train")
    results = []

    def failed(run, error: Exception) -> None:
        if not isinstance(error, (ValueError, PySparkException)):
            raise error
        status = "invalid" if isinstance(error, ValueError) else "failed"
        results.append((run.run_id, status, str(error), None, None, None, None))

    groups: dict[int, list[tuple]] = {}
    for run in runs:
        error = run_config_error(run)
        if error:
            results.append((run.run_id, "invalid", error, None, None, None, None))
            continue
        config = TrainConfig(
            steps=int(run.n_steps),
            learning_rate=float(run.learning_rate),
            penalty=run.reg_type,
            reg_param=float(run.reg_param),
            init=run.init,
            seed=int(run.seed) if run.seed is not None else SPLIT_SEED,
            threshold=float(run.threshold),
        )
        groups.setdefault(int(run.top_n), []).append((run, config))
    for top_n, members in groups.items():
        try:
            state = fit_preparation(current.filter(is_train), layout, top_n)
            table = cache_table(training_table(current, state, is_train, F.col(layout.label)), state, expected_rows(state))
        except (ValueError, PySparkException) as error:
            for run, _ in members:
                failed(run, error)
            continue
        try:
            found = train_together(table, state, [lambda shared, c=config: train(shared, state, c) for _, config in members])
        finally:
            table.unpersist()
        for (run, _), result in zip(members, found):
            if isinstance(result, Exception):
                failed(run, result)
                continue
            m = metrics.metrics_from_counts(**result.confusion)
            results.append((run.run_id, "ok", None, m["accuracy"], m["precision"], m["recall"], m["f1"]))
    spark.createDataFrame(results, GRID_RESULT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{out}/results")
    return spark.read.parquet(f"{out}/results")


def calibration_by_decile(spark: SparkSession, folder: str, out: str | None = None, layout: Layout = LOG_LAYOUT) -> DataFrame:
    """Predicted against observed click rate per score decile of the test split.

    Trains the published model on current impressions, scores the test rows,
    and cuts the scores at deciles from a quantile sketch (no global sort).
    A well calibrated model has ``mean_p`` close to ``ctr`` in every decile.
    """
    out = out or run_dir(spark, "calibration")
    state, result = train_landed(spark, folder, f"{out}/model")
    current = spark.read.parquet(f"{out}/model/current")
    test = current.filter(split_of(F.col(layout.key)) == F.lit("test"))
    scored = score_rows(test, state, result.weights, [layout.label])
    edges = scored.agg(F.percentile_approx("p", [i / 10 for i in range(1, 10)], 10_000).alias("e")).collect()[0].e or []
    decile = F.lit(1)
    for edge in edges:
        decile = decile + (F.col("p") > F.lit(float(edge))).cast("int")
    return (
        scored.withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("p").alias("p_min"),
            F.max("p").alias("p_max"),
            F.avg("p").alias("mean_p"),
            F.avg(F.col(layout.label).cast("double")).alias("ctr"),
        )
        .orderBy("decile")
    )
