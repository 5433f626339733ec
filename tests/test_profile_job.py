"""The whole-profile job agrees, section by section, with the standalone profile queries."""

from __future__ import annotations

import pytest

from clicklens.plans import profiling


@pytest.fixture(scope="module")
def sections(spark, sf001):
    got: dict = {}
    for r in profiling.profile_job(spark, sf001).collect():
        got.setdefault(r.section, {})[(r.column_name, r.item)] = r.value
    return got


def same(a: dict, b: dict) -> bool:
    if a.keys() != b.keys():
        return False
    for k in a:
        if (a[k] is None) != (b[k] is None):
            return False
        if a[k] is not None and abs(a[k] - b[k]) > 1e-9:
            return False
    return True


def test_counting_sections(spark, sf001, sections):
    top_counts = {(r.column_name, str(r.rank)): float(r.n) for r in profiling.top_counts(spark, sf001).collect()}
    distinct = {(r.column_name, "distinct"): float(r.distinct) for r in profiling.distinct_counts(spark, sf001).collect()}
    top_values = {
        (r.column_name, f"{r.rank}:{'NULL' if r.value is None else r.value}"): float(r.n)
        for r in profiling.top_values(spark, sf001).collect()
    }
    assert same(sections["top_counts"], top_counts)
    assert same(sections["distinct"], distinct)
    assert same(sections["top_values"], top_values)


def test_numeric_sections(spark, sf001, sections):
    hist = {(r.column_name, str(r.bin)): float(r.n) for r in profiling.histogram(spark, sf001).collect()}
    corr = {(r.col_a, r.col_b): r.r for r in profiling.correlation_matrix(spark, sf001).collect()}
    missing = {(r.column_name, "missing"): float(r.missing) for r in profiling.missing_counts(spark, sf001).collect()}
    assert same(sections["histogram"], hist)
    assert same(sections["correlation"], corr)
    assert same(sections["missing"], missing)
    rows = {k[1]: v for k, v in sections["row_counts"].items()}
    assert rows["train"] + rows["test"] == spark.read.parquet(f"{sf001}/click_log.parquet").count()
