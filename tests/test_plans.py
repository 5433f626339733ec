"""Plan checks: preparation stays JVM-side, scans are pruned, value counts share one shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklens.layout import LOG_LAYOUT
from clicklens.operators import counts, split
from clicklens.operators.features import fit_preparation


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_transform_has_no_python_and_reads_needed_columns(spark, sf001):
    log = spark.read.parquet(f"{sf001}/click_log.parquet")
    state = fit_preparation(split.train_rows(log))
    plan = physical(state.transform(split.with_split(log), ["impression_id"], "Label"))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "event_time" not in plan.split("FileScan")[1].split("\n")[0]


def test_value_counts_use_one_shuffle_for_all_columns(spark, sf001):
    log = spark.read.parquet(f"{sf001}/click_log.parquet")
    plan = physical(counts.top_values(split.train_rows(log), LOG_LAYOUT.categorical, 3))
    # One exchange for the (column, value) counts, one for the per-column top-k.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "WindowGroupLimit" in plan and "partial_count" in plan


def test_complete_rows_filter_reaches_the_scan(spark, sf001):
    from clicklens.plans import profiling

    pushed = [line for line in formatted(profiling.drop_incomplete(spark, sf001)).split("\n") if "PushedFilters" in line]
    assert pushed and "IsNotNull(impression_id)" in pushed[0] and "IsNotNull(C25)" in pushed[0]
