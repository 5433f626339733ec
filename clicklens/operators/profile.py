"""Profiling aggregates over a labelled table.

Each summary is one global aggregate (partial results per task, one small
final merge) reshaped into one row per column, so the number of Spark jobs
does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.expressions import is_missing
from clicklens.operators.counts import unpivot_values, value_counts


def _rows_per_column(one_row: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Reshape a one-row aggregate with ``<column>__<field>`` entries to one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{f}").alias(f) for f in fields])
        for c in columns
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null count, mean, sample deviation, min and max per column (one pass).

    The columns are unpivoted to one DOUBLE value column and aggregated per
    column name, so the partial aggregate keeps five small buffers whatever
    the number of columns and stays inside whole-stage code generation (a
    single wide aggregate would exceed the generated-code field limit).
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        ids=[], values=list(columns), variableColumnName="column_name", valueColumnName="x"
    )
    counted = long.groupBy("column_name").agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(counted), "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "stddev", "min", "max"
    )


def median_numeric(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate median per column with rank error ``1/accuracy``; exact ``n``.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so memory
    is bounded whatever the data size; the median is always an observed value.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.count(F.col(c)).alias(f"{c}__n"),
            F.percentile_approx(F.col(c), 0.5, accuracy).cast("double").alias(f"{c}__median"),
        ]
    return _rows_per_column(df.agg(*aggs), columns, ["n", "median"])


# Width of the coarse buckets of the exact median: values sharing their high 16 bits.
_COARSE_BITS = 16


def median_numeric_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact lower median per integer column: the smallest v with at least half the values <= v.

    Two bounded passes instead of sorting or collecting a column:

    1. count values per ``(column, value >> 16)`` bucket (at most 65,536 buckets
       per 32-bit column) and find the bucket holding rank ``ceil(n / 2)``;
    2. count distinct values only inside that one bucket per column (at most
       65,536 values) and walk them to the target rank.

    Every window works on at most 65,536 rows per column, and the chosen
    buckets (one per column) are broadcast with a proven size.
    """
    spark = df.sparkSession
    long = (
        df.select(*[F.col(c).cast("bigint").alias(c) for c in columns])
        .unpivot(ids=[], values=list(columns), variableColumnName="column_name", valueColumnName="v")
        .filter(F.col("v").isNotNull())
        .withColumn("coarse", F.shiftright(F.col("v"), _COARSE_BITS))
    )
    coarse = long.groupBy("column_name", "coarse").agg(F.count(F.lit(1)).alias("cnt"))
    w_all = F.sum("cnt").over(_window("column_name"))
    w_run = F.sum("cnt").over(_window("column_name", "coarse", running=True))
    located = (
        coarse.withColumn("n", w_all)
        .withColumn("cum", w_run)
        .withColumn("target", F.ceil(F.col("n") / F.lit(2)).cast("bigint"))
        .filter((F.col("cum") >= F.col("target")) & (F.col("cum") - F.col("cnt") < F.col("target")))
        .select("column_name", "coarse", "n", (F.col("target") - (F.col("cum") - F.col("cnt"))).alias("rank_in"))
    )
    fine = (
        long.join(F.broadcast(located.select("column_name", "coarse")), ["column_name", "coarse"])
        .groupBy("column_name", "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("coarse", F.shiftright(F.col("v"), _COARSE_BITS))
        .join(F.broadcast(located), ["column_name", "coarse"])
        .withColumn("cum", F.sum("cnt").over(_window("column_name", "v", running=True)))
        .filter((F.col("cum") >= F.col("rank_in")) & (F.col("cum") - F.col("cnt") < F.col("rank_in")))
        .select("column_name", "n", F.col("v").cast("int").alias("median"))
    )
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(fine), "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "median"
    )


def _window(partition: str, order: str | None = None, running: bool = False):
    from pyspark.sql import Window

    w = Window.partitionBy(partition)
    if order:
        w = w.orderBy(order)
    if running:
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return w


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per column (one pass).

    Uses the mergeable DataSketches HLL sketch with ``2**lg_k`` buckets (relative
    standard error about ``1.04 / sqrt(2**lg_k)``, 0.8% at the default), so each
    task keeps a few kilobytes per column whatever the data size.
    """
    # the sketch skips empty strings, so text gets a character in front
    text = {f.name for f in df.schema if f.dataType.simpleString() == "string"}
    value = {c: F.concat(F.lit("="), F.col(c)) if c in text else F.col(c) for c in columns}
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(value[c], lg_k)).alias(f"{c}__distinct") for c in columns]
    return _rows_per_column(df.agg(*aggs), columns, ["distinct"])


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL (or NaN for floating columns) count per column (one pass)."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count_if(is_missing(F.col(c), types[c])).alias(f"{c}__missing") for c in columns]
    return _rows_per_column(df.agg(*aggs), columns, ["missing"])


def column_types(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type)`` of a table, from its schema."""
    rows = [(i, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column; an empty string (or NaN) is a value.

    Written as one ``IS NOT NULL`` predicate per column rather than
    ``na.drop``, so the predicates reach the parquet scan and row groups whose
    statistics show NULLs in a column can be skipped.
    """
    keep = None
    for c in df.columns:
        cond = F.col(c).isNotNull()
        keep = cond if keep is None else keep & cond
    return df if keep is None else df.filter(keep)


def summarize(df: DataFrame, column: str) -> DataFrame:
    """Count of rows, and mean, sample deviation, min and max of one column, as one row."""
    x = F.col(column).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 15, bounds_known: dict | None = None) -> DataFrame:
    """Equal-width histograms over [min, max] of each column, empty bins included.

    Pass 1 is a global min/max aggregate (skipped when ``bounds_known`` gives
    each column's observed min and max); pass 2 maps each value to its bin
    with literal bounds and counts ``(column, bin)`` with partial aggregation.
    A constant column is widened to [v - 0.5, v + 0.5]; the last bin is closed.
    """
    spark = df.sparkSession
    if bounds_known is None:
        bounds_row = df.agg(
            *[F.min(F.col(c).cast("double")).alias(f"{c}__lo") for c in columns],
            *[F.max(F.col(c).cast("double")).alias(f"{c}__hi") for c in columns],
        ).collect()[0]
        bounds_known = {c: (bounds_row[f"{c}__lo"], bounds_row[f"{c}__hi"]) for c in columns}
    bounds = {}
    for c in columns:
        lo, hi = bounds_known[c]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        bounds[c] = (lo, hi)
    schema = "column_name string, bin int, bin_lo double, bin_hi double, n bigint"
    if not bounds:
        return spark.createDataFrame([], schema)

    def bin_of(c: str) -> Column:
        lo, hi = bounds[c]
        w = (hi - lo) / bins
        x = F.col(c).cast("double")
        guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(bins))
        # Correct the floating-point guess against the exact bin edges lo + (b-1)*w.
        lower = F.lit(lo) + (guess - 1).cast("double") * F.lit(w)
        upper = F.lit(lo) + guess.cast("double") * F.lit(w)
        fixed = (
            F.when((x < lower) & (guess > 1), guess - 1)
            .when((x >= upper) & (guess < bins), guess + 1)
            .otherwise(guess)
        )
        return F.when(x.isNotNull(), fixed)

    cols = list(bounds)
    binned = df.select(*[bin_of(c).alias(c) for c in cols]).unpivot(
        ids=[], values=cols, variableColumnName="column_name", valueColumnName="bin"
    )
    counts = binned.filter(F.col("bin").isNotNull()).groupBy("column_name", "bin").agg(
        F.count(F.lit(1)).alias("n")
    )
    grid_rows = []
    for c in cols:
        lo, hi = bounds[c]
        w = (hi - lo) / bins
        for b in range(1, bins + 1):
            grid_rows.append((c, b, lo + (b - 1) * w, lo + b * w))
    grid = spark.createDataFrame(grid_rows, "column_name string, bin int, bin_lo double, bin_hi double")
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


_MOMENT_FIELDS = ("n", "mean_a", "mean_b", "m2a", "m2b", "cab", "low", "high")  # low, high: of the first column


def _moment_functions():
    """Merge functions for pairwise co-moments, built as closures so tasks need no package import."""
    fields = _MOMENT_FIELDS

    def merge(total, part):
        # Chan's parallel update; every entry is an array of k*k cells.
        import numpy as np

        if total is None:
            return {f: np.asarray(part[f], dtype=float) for f in fields}
        na, nb = total["n"], np.asarray(part["n"], dtype=float)
        both = na + nb
        with np.errstate(divide="ignore", invalid="ignore"):
            w = np.where(both > 0, na * nb / both, 0.0)
            share = np.where(both > 0, nb / both, 0.0)
        da = np.asarray(part["mean_a"]) - total["mean_a"]
        db = np.asarray(part["mean_b"]) - total["mean_b"]
        return {
            "n": both,
            "mean_a": total["mean_a"] + da * share,
            "mean_b": total["mean_b"] + db * share,
            "m2a": total["m2a"] + np.asarray(part["m2a"]) + da * da * w,
            "m2b": total["m2b"] + np.asarray(part["m2b"]) + db * db * w,
            "cab": total["cab"] + np.asarray(part["cab"]) + da * db * w,
            "low": np.minimum(total["low"], part["low"]),
            "high": np.maximum(total["high"], part["high"]),
        }

    def to_batch(total):
        import pyarrow as pa

        return pa.RecordBatch.from_pydict(
            {f: [total[f].tolist()] for f in fields},
            schema=pa.schema([(f, pa.list_(pa.float64())) for f in fields]),
        )

    def merge_batches(batches):
        total = None
        for rb in batches:
            cols = {f: rb.column(f).to_pylist() for f in fields}
            for i in range(rb.num_rows):
                total = merge(total, {f: cols[f][i] for f in fields})
        if total is not None:
            yield to_batch(total)

    return merge, to_batch, merge_batches


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every pair over rows where both are present (one pass).

    ``col_b`` is earlier than ``col_a`` in ``columns``.  r is NULL when fewer
    than two rows pair up or either column is constant over them, and is
    clipped to [-1, 1] against rounding.

    Every task turns its Arrow batches into NumPy matrices and gets the
    pairwise-complete co-moments of all pairs from four masked matrix
    products, after centring each column on its batch mean; batches are
    merged inside the task with the parallel-variance formulas, so each task
    emits one row of ``k x k`` moment matrices.  Many tasks are merged once
    more on executors before the driver combines the rest.  As one SQL
    aggregate the same statistics need eleven buffers per pair, which breaks
    whole-stage code generation beyond a handful of columns.
    """
    import numpy as np

    from clicklens.operators.partials import collect_merged

    k = len(columns)
    merge, to_batch, merge_batches = _moment_functions()

    def moments(batches):
        import numpy as np

        total = None
        for rb in batches:
            n_rows = rb.num_rows
            if n_rows == 0:
                continue
            x = np.empty((n_rows, k))
            for i in range(k):
                x[:, i] = rb.column(i).to_numpy(zero_copy_only=False)
            present = ~np.isnan(x)
            m = present.astype(float)
            counts = m.sum(axis=0)
            shift = np.where(counts > 0, np.where(present, x, 0.0).sum(axis=0) / np.maximum(counts, 1.0), 0.0)
            d = np.where(present, x - shift, 0.0)
            n = m.T @ m
            sa = d.T @ m
            sb = m.T @ d
            saa = (d * d).T @ m
            sbb = m.T @ (d * d)
            sab = d.T @ d
            with np.errstate(divide="ignore", invalid="ignore"):
                mean_a = np.where(n > 0, sa / n, 0.0)
                mean_b = np.where(n > 0, sb / n, 0.0)
            part = {
                "n": n.ravel(),
                "mean_a": (mean_a + shift[:, None]).ravel(),
                "mean_b": (mean_b + shift[None, :]).ravel(),
                "m2a": np.where(n > 0, saa - sa * mean_a, 0.0).ravel(),
                "m2b": np.where(n > 0, sbb - sb * mean_b, 0.0).ravel(),
                "cab": np.where(n > 0, sab - sa * mean_b, 0.0).ravel(),
            }
            for f, none, pick in (("low", np.inf, np.min), ("high", -np.inf, np.max)):
                seen = np.where(present, x, none)
                part[f] = np.stack([pick(np.where(present[:, [j]], seen, none), axis=0) for j in range(k)], axis=1).ravel()
            total = merge(total, part)
        if total is not None:
            yield to_batch(total)

    schema = ", ".join(f"{f} array<double>" for f in _MOMENT_FIELDS)
    partials = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).mapInArrow(moments, schema)
    total = None
    for row in collect_merged(partials, merge_batches, schema):
        total = merge(total, {f: row[f] for f in _MOMENT_FIELDS})
    if total is None:
        total = {f: np.zeros(k * k) for f in _MOMENT_FIELDS}
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns[:i]):
            c = i * k + j
            n, sxx, syy, sxy = int(total["n"][c]), total["m2b"][c], total["m2a"][c], total["cab"][c]
            r = None
            varies = all(total["low"][x] < total["high"][x] for x in (c, j * k + i))
            if n >= 2 and varies and sxx > 0 and syy > 0:
                r = float(max(-1.0, min(1.0, sxy / np.sqrt(sxx * syy))))
            rows.append((a, b, n, r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n bigint, r double")


def approx_top_values(df: DataFrame, columns: Sequence[str], support: float = 0.01) -> DataFrame:
    """Values holding at least ``support`` of the rows in each column, with their counts.

    Pass 1 runs the mergeable frequent-items sketch (``freqItems``) with half the
    support; it keeps at most ``2 / support`` candidates per column, a proven
    bound.  Pass 2 counts exactly those candidates (broadcast) and the NULLs, and
    keeps the ones reaching the support.
    """
    spark = df.sparkSession
    cast = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    sketch = cast.stat.freqItems(list(columns), support / 2).collect()[0]
    cand_rows = []
    for c in columns:
        for v in sketch[f"{c}_freqItems"] or []:
            if v is not None:
                cand_rows.append((c, v))
    candidates = spark.createDataFrame(cand_rows, "column_name string, value string").withColumn(
        "candidate", F.lit(True)
    )
    counted = (
        unpivot_values(cast, columns)
        .join(F.broadcast(candidates), ["column_name", "value"], "left")
        .filter(F.col("candidate") | F.col("value").isNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("est_n"))
    )
    rows = df.count()
    return counted.filter(F.col("est_n") >= F.lit(support * rows))


def ctr_by_category(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Impressions, clicks and click rate for every value of every column, NULL included."""
    return value_counts(df, columns, label).select(
        "column_name",
        "value",
        F.col("n").alias("impressions"),
        F.col("clicks"),
        (F.col("clicks") / F.col("n")).alias("ctr"),
    )


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows by ``order`` (a per-task top-n, then one small merge)."""
    return df.orderBy(*order).limit(n)
