"""Strict integer parsing against a plain-Python statement of the rule, on generated texts."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicklens.functions.expressions import strict_int

# Characters that make parsing interesting: ASCII and full-width digits, signs,
# spaces, a dot, exponent letters and a plain letter.
ALPHABET = "0123456789０１-+ .eE a"


def reference(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


texts = st.one_of(
    st.none(),
    st.text(alphabet=ALPHABET, max_size=12),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.integers(min_value=-(2**33), max_value=2**33).map(lambda v: f"  {v} "),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_strict_int_matches_the_rule(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", strict_int(F.col("t")).alias("v")).collect()}
    assert got == {i: reference(t) for i, t in enumerate(batch)}


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=50, max_size=300, unique=True))
def test_split_rule_matches_md5(spark, ids):
    import hashlib

    from clicklens.functions.expressions import split_of

    df = spark.createDataFrame([(i,) for i in ids], "impression_id long")
    got = {r.impression_id: r.s for r in df.select("impression_id", split_of(F.col("impression_id")).alias("s")).collect()}
    want = {
        i: "test" if int(hashlib.md5(f"2615:{i}".encode()).hexdigest()[:8], 16) % 100 < 20 else "train" for i in ids
    }
    assert got == want
