"""Fitted feature preparation: impute, collapse rare categories, one-hot, scale.

``fit_preparation`` reads the train rows twice:

1. one shared value-count shuffle over all category fields, ranked to the top
   ``max(top_n, 2)`` values per column (NULL counted as a value);
2. one global aggregate with the row count, a quantile sketch (median), count,
   mean and population variance of every numeric field, and the NULL count of
   every category field.

Everything else (modes, keep-sets, vocabulary, and the mean and population
deviation of every encoded feature) follows exactly from those small results,
so the fitted state is sized by columns x top_n and never by rows.

``PreparedState`` applies the state as one projection: no join, no UDF, and
literal values that Catalyst folds into generated code.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.layout import LOG_LAYOUT, RARE, Layout
from clicklens.operators.counts import rank_values, value_counts
from clicklens.operators.profile import median_numeric_exact


class FitError(ValueError):
    """The train rows cannot support the requested preparation."""


@dataclass
class PreparedState:
    """Everything fitted on train rows; small enough to travel as literals."""

    numeric: list[str]
    categorical: list[str]
    top_n: int
    rare: str
    train_rows: int
    medians: dict[str, int]
    modes: dict[str, str]
    mode_counts: dict[str, int]
    top: dict[str, list[list]]          # column -> [[rank, value or None, n], ...] up to top_n
    keep: dict[str, list[str]]          # column -> sorted keep-set
    vocabulary: list[list]              # [[position, feature, column_name, value or None], ...]
    means: list[float]
    stds: list[float]

    # ---- layout -------------------------------------------------------------

    @property
    def width(self) -> int:
        return len(self.vocabulary)

    @property
    def feature_names(self) -> list[str]:
        return [v[1] for v in self.vocabulary]

    def column_entries(self, column: str) -> list[list]:
        return [v for v in self.vocabulary if v[2] == column and v[3] is not None]

    # ---- expressions --------------------------------------------------------

    def filled_numeric(self, c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(self.medians[c])).cast("int")

    def filled_category(self, c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(self.modes[c]))

    def processed_category(self, c: str) -> Column:
        filled = self.filled_category(c)
        return F.when(filled.isin(*self.keep[c]), filled).otherwise(F.lit(self.rare))

    def indicator_columns(self) -> list[Column]:
        out = []
        for c in self.categorical:
            proc = self.processed_category(c)
            for entry in self.column_entries(c):
                out.append((proc == F.lit(entry[3])).cast("double"))
        return out

    def raw_features(self) -> Column:
        """Dense array: filled numerics, then 0/1 indicators in vocabulary order."""
        nums = [self.filled_numeric(c).cast("double") for c in self.numeric]
        return F.array(*nums, *self.indicator_columns())

    def scaled_columns(self) -> list[Column]:
        """Every encoded feature standardized with the train moments; 0.0 where the deviation is 0."""
        nums = [self.filled_numeric(c).cast("double") for c in self.numeric]
        raw = nums + self.indicator_columns()
        return [_scale(x, m, s) for x, m, s in zip(raw, self.means, self.stds)]

    def scaled_features(self) -> Column:
        """Dense standardized array in vocabulary order."""
        return F.array(*self.scaled_columns())

    def require_medians(self) -> None:
        """Training needs a value in every cell, so every integer field needs a median."""
        for c in self.numeric:
            if self.medians[c] is None:
                raise FitError(f"numeric column {c} has no non-null train value, so it has no median")

    # ---- persistence --------------------------------------------------------

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "PreparedState":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state below ``path`` as one small table in a single job.

        Rows ``(section, position, column_name, value, mean, std)``: the
        fills (median or mode per column), the keep-sets, and the vocabulary
        with the moments of every position, plus one ``state`` row holding the
        whole state as JSON for an exact reload.
        """
        rows = [("state", None, None, self.to_json(), None, None)]
        rows += [("median", None, c, None if self.medians[c] is None else str(self.medians[c]), None, None) for c in self.numeric]
        rows += [("mode", None, c, self.modes[c], None, None) for c in self.categorical]
        rows += [("keep", None, c, v, None, None) for c in self.categorical for v in self.keep[c]]
        rows += [
            ("vocabulary", int(pos), col, feat if val is None else val, float(m), float(sd))
            for (pos, feat, col, val), m, sd in zip(self.vocabulary, self.means, self.stds)
        ]
        spark.createDataFrame(
            rows, "section string, position int, column_name string, value string, mean double, std double"
        ).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreparedState":
        return cls.from_json(spark.read.parquet(path).filter(F.col("section") == "state").collect()[0].value)

    def vocabulary_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [tuple(v) for v in self.vocabulary],
            "position int, feature string, column_name string, value string",
        )

    def moments_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            list(zip(range(self.width), self.means, self.stds)), "position int, mean double, std double"
        )

    # ---- application --------------------------------------------------------

    def transform(self, df: DataFrame, keep_columns: Sequence[str], label: str | None, scaled: bool = True) -> DataFrame:
        cols = [F.col(c) for c in keep_columns]
        if label is not None:
            cols.append(F.col(label).alias("label"))
        feats = self.scaled_features() if scaled else self.raw_features()
        return df.select(*cols, feats.alias("features"))


def _scale(x: Column, mean: float, std: float) -> Column:
    if not std or std <= 0.0 or math.isnan(std):
        return F.lit(0.0)
    return (x - F.lit(mean)) / F.lit(std)


def fit_keep_sets(train: DataFrame, layout: Layout = LOG_LAYOUT, top_n: int = 3) -> tuple[dict, dict]:
    """Only the category keep-sets and modes (one value-count shuffle, no numeric pass)."""
    ranked = rank_values(value_counts(train, layout.categorical), max(top_n, 2)).collect()
    by_col: dict[str, list] = {c: [] for c in layout.categorical}
    for r in ranked:
        by_col[r.column_name].append((int(r.rank), r.value, int(r.n)))
    keep, modes = {}, {}
    for c in layout.categorical:
        ranks = sorted(by_col[c])
        non_null = [v for _, v, _ in ranks if v is not None]
        if not non_null:
            raise FitError(f"category column {c} has no non-null train value, so it has no mode")
        modes[c] = non_null[0]
        keep[c] = sorted({v for rk, v, _ in ranks if rk <= top_n and v is not None} | {modes[c]})
    return keep, modes


def fit_preparation(
    train: DataFrame,
    layout: Layout = LOG_LAYOUT,
    top_n: int = 3,
    rare: str = RARE,
    accuracy: int = 10_000,
    exact_medians: bool = False,
    skip_empty: bool = False,
    counts: DataFrame | None = None,
) -> PreparedState:
    """Fit medians, modes, keep-sets, vocabulary and moments on train rows.

    With ``exact_medians`` the integer fields get their exact lower medians.
    With ``skip_empty`` a field that is NULL throughout adds no feature instead
    of being an error.  ``counts`` are the category fields' ``value_counts`` on
    these rows, if they are known already.
    """
    return fit_preparations(train, [top_n], layout, rare, accuracy, exact_medians, skip_empty, counts)[0]


def fit_preparations(
    train: DataFrame,
    top_ns: Sequence[int],
    layout: Layout = LOG_LAYOUT,
    rare: str = RARE,
    accuracy: int = 10_000,
    exact_medians: bool = False,
    skip_empty: bool = False,
    counts: DataFrame | None = None,
) -> list[PreparedState]:
    """``fit_preparation`` for several numbers of kept categories, which share its passes over the rows."""
    if min(top_ns) < 1:
        raise FitError(f"top_n must be at least 1, got {min(top_ns)}")
    numeric, categorical = list(layout.numeric), list(layout.categorical)

    ranked = (
        rank_values(value_counts(train, categorical) if counts is None else counts, max(*top_ns, 2))
        .select("column_name", "rank", "value", "n")
        .collect()
    )
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in numeric:
        x = F.col(c)
        aggs += [
            F.percentile_approx(x, 0.5, accuracy).alias(f"{c}__median"),
            F.count(x).alias(f"{c}__n"),
            F.avg(x.cast("double")).alias(f"{c}__mean"),
            F.var_pop(x.cast("double")).alias(f"{c}__var"),
        ]
    for c in categorical:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
    stats = train.agg(*aggs).collect()[0]
    rows = int(stats["__rows"])
    if rows == 0:
        raise FitError("no train rows to fit on")

    by_col: dict[str, list] = {c: [] for c in categorical}
    for r in ranked:
        by_col[r.column_name].append((int(r.rank), r.value, int(r.n)))
    if skip_empty:
        numeric = [c for c in numeric if stats[f"{c}__n"]]
        categorical = [c for c in categorical if stats[f"{c}__nulls"] < rows]
    exact = {r.column_name: r.median for r in median_numeric_exact(train, numeric).collect()} if exact_medians and numeric else {}
    medians = {}
    for c in numeric:
        median = exact.get(c, stats[f"{c}__median"])
        medians[c] = None if median is None else int(median)
    states = []
    for top_n in top_ns:
        modes, mode_counts, top, keep = {}, {}, {}, {}
        for c in categorical:
            ranks = sorted(by_col[c])
            non_null = [(rk, v, n) for rk, v, n in ranks if v is not None]
            if not non_null:
                raise FitError(f"category column {c} has no non-null train value, so it has no mode")
            modes[c], mode_counts[c] = non_null[0][1], non_null[0][2]
            top[c] = [[rk, v, n] for rk, v, n in ranks if rk <= top_n]
            keep[c] = sorted({v for _, v, _ in top[c] if v is not None} | {modes[c]})

        # Vocabulary and exact indicator moments from the counts.
        vocabulary: list[list] = [[i, c, c, None] for i, c in enumerate(numeric)]
        means: list[float] = []
        stds: list[float] = []
        for c in numeric:
            n = int(stats[f"{c}__n"])
            k = rows - n
            m = float(medians[c] or 0)
            mu = float(stats[f"{c}__mean"]) if n else 0.0
            m2 = float(stats[f"{c}__var"]) * n if n else 0.0
            mean = (n * mu + k * m) / rows
            m2_all = m2 + (mu - m) ** 2 * n * k / rows
            means.append(mean)
            stds.append(math.sqrt(max(m2_all, 0.0) / rows))
        for c in categorical:
            counts = {v: n for _, v, n in by_col[c] if v is not None}
            nulls = int(stats[f"{c}__nulls"])
            keep_counts = {v: counts[v] for v in keep[c]}
            keep_counts[modes[c]] += nulls
            collapsed = rows - sum(keep_counts.values())
            processed = dict(keep_counts)
            if collapsed > 0:
                processed[rare] = processed.get(rare, 0) + collapsed
            for v in sorted(processed):
                q = processed[v] / rows
                vocabulary.append([len(vocabulary), f"{c}={v}", c, v])
                means.append(q)
                stds.append(math.sqrt(max(q * (1.0 - q), 0.0)))
        states.append(PreparedState(
            numeric=numeric,
            categorical=categorical,
            top_n=top_n,
            rare=rare,
            train_rows=rows,
            medians=medians,
            modes=modes,
            mode_counts=mode_counts,
            top=top,
            keep=keep,
            vocabulary=vocabulary,
            means=means,
            stds=stds,
        ))
    return states
