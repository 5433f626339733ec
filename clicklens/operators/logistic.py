"""Logistic regression with given weights: scores, losses, one gradient step, classes.

All of these are single projections or single global aggregates with the
weights as literals, so they run inside generated code with partial sums per
task and one tiny final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.logistic import linear_score, log1p_exp_neg, sigmoid

PENALTIES = (None, "ridge", "lasso")


def check_penalty(penalty: str | None) -> None:
    """Reject unknown penalty names instead of silently training without one."""
    if penalty not in PENALTIES:
        raise ValueError(f"unknown penalty {penalty!r}: use None, 'ridge' or 'lasso'")


def zero_filled(columns: Sequence[str]) -> list[Column]:
    """Numeric inputs as DOUBLE with NULL read as 0.0."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns]


def checked_label(label: Column) -> Column:
    """The label as it is; any value but 0 and 1 raises an error."""
    return F.when(label.isin(0, 1), label).otherwise(
        F.raise_error(F.concat(F.lit("label must be 0 or 1, got "), F.coalesce(label.cast("string"), F.lit("NULL"))))
    )


def score(df: DataFrame, xs: Sequence[Column], weights: Sequence[float], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus linear score ``z`` and probability ``p``."""
    z = linear_score(xs, weights)
    return df.select(*keep, z.alias("z")).withColumn("p", sigmoid(F.col("z")))


def predict_class(
    df: DataFrame, xs: Sequence[Column], weights: Sequence[float], keep: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """``keep`` columns, ``p`` and ``predicted`` = 1 when ``p >= threshold``."""
    scored = score(df, xs, weights, keep)
    return scored.select(*keep, "p", (F.col("p") >= F.lit(threshold)).cast("int").alias("predicted"))


def log_loss(df: DataFrame, xs: Sequence[Column], label: str, weights: Sequence[float], reduction: str = "mean") -> DataFrame:
    """One row: ``rows`` and the mean (or summed) logistic loss on 0/1 labels.

    The margin is ``z`` for label 1 and ``-z`` for label 0 (the -1/+1 reading
    of the labels); any other label raises an error.
    """
    y = checked_label(F.col(label))
    z = linear_score(xs, weights)
    m = F.when(y == 1, z).otherwise(-z)
    agg = F.avg(log1p_exp_neg(m)) if reduction == "mean" else F.sum(log1p_exp_neg(m))
    return df.agg(F.count(F.lit(1)).alias("rows"), agg.alias("loss"))


def gradient_step(
    df: DataFrame,
    xs: Sequence[Column],
    label: str,
    weights: Sequence[float],
    learning_rate: float = 0.1,
    penalty: str | None = None,
    reg_param: float = 0.1,
    reduction: str = "mean",
) -> DataFrame:
    """One full-batch step: rows ``(position, weight)`` for the bias and every input.

    ``reduction='mean'`` uses ``mean((p - y) x')``; ``'sum'`` the summed gradient
    ``sum(-s (1 - sigmoid(s z)) x')`` with ``s = 2y - 1``, which is the same sum
    of ``(p - y) x'``.  Ridge adds ``2 * reg_param * w_j`` and lasso
    ``reg_param * sign(w_j)`` (with sign(0) = 0) for every weight but the bias.
    """
    check_penalty(penalty)
    y = checked_label(F.col(label)).cast("double")
    z = linear_score(xs, weights)
    resid = sigmoid(z) - y
    xprime = [F.lit(1.0)] + list(xs)
    red = F.avg if reduction == "mean" else F.sum
    grads = df.agg(*[red(resid * x).alias(f"g{j}") for j, x in enumerate(xprime)])
    rows = []
    for j, w in enumerate(weights):
        g = F.col(f"g{j}")
        if j > 0 and penalty == "ridge":
            g = g + F.lit(2.0 * reg_param * w)
        elif j > 0 and penalty == "lasso":
            sign = (w > 0) - (w < 0)
            g = g + F.lit(reg_param * sign)
        rows.append(F.struct(F.lit(j).alias("position"), (F.lit(float(w)) - F.lit(learning_rate) * g).alias("weight")))
    return grads.select(F.explode(F.array(*rows)).alias("r")).select("r.position", "r.weight")
