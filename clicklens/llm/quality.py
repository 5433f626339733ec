"""Quality rules whose cutoffs keep the share of wrongly rejected good documents below a limit.

All steps are DataFrame operations.  Cutoffs are chosen on labelled documents
by exact binomial tests, from lenient to strict, until the first that fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# customary limits of the single rules; a document's badness is its largest excess over them
SYMBOLS_PER_WORD, REPEATED_LINES, WORD_LENGTH = 0.1, 0.3, 10.0
CUTOFFS = tuple(round(2 - 0.05 * k, 2) for k in range(31))  # fixed beforehand, so labels cannot bend them


def text_features(docs: DataFrame) -> DataFrame:
    """Counts of every whole text beside ``doc_id`` and ``lang``; a NULL text has no words.

    ``n_repeat_words`` counts the words inside 3-word windows that occur more
    than once: windows are sorted by fingerprint, so equal ones are neighbours.
    The result is stored, because a filter on it would otherwise be pushed below
    and sort the windows again for each of them.
    """
    text = F.coalesce("text", F.lit(""))
    d = docs.select("doc_id", "lang", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(WORD))
    windows = F.transform(
        F.sequence(F.lit(0), F.col("n_words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")),
    )
    d = d.select(
        "doc_id",
        "lang",
        "words",
        F.size("words").alias("n_words"),
        F.char_length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    d = d.withColumn("windows", F.when(F.col("n_words") >= 3, F.sort_array(windows))).withColumn("n_lines", F.size("lines")).withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("lines"))).drop("words", "lines")
    found = F.filter("windows", lambda x, j: ((j > 0) & (F.get("windows", j - 1).h == x.h)) | F.coalesce(F.get("windows", j + 1).h == x.h, F.lit(False)))
    covered = F.aggregate(
        F.sort_array(F.transform(found, lambda x: x.i)),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a.n + F.least(F.lit(3), i - a.last)).alias("n")),
        lambda a: a.n,
    )
    counts = d.select("doc_id", "lang", F.col("n_words").cast("long"), "word_chars", "n_symbols", F.col("n_lines").cast("long"), F.col("n_dup_lines").cast("long"), F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    return stored(counts, "text-features")


def judged(features: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short or mostly repetition) and ``badness``, 1 at the customary limits."""
    words = F.greatest("n_words", F.lit(1))
    badness = F.greatest(F.col("n_symbols") / words / SYMBOLS_PER_WORD, F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)) / REPEATED_LINES, F.col("word_chars") / words / WORD_LENGTH)
    return features.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).withColumn("badness", badness)


def log_binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Natural logarithm of P(X <= k) for X binomial with n trials, summed term by term."""
    odds = F.lit(p / (1 - p))

    def add(a: Column, i: Column) -> Column:
        term = a.term + F.log((n - i + 1) / i * odds)
        top = F.greatest(a.total, term)
        total = top + F.log1p(F.exp(F.least(a.total, term) - top))
        return F.when(i == 0, a).otherwise(F.struct(term.alias("term"), total.alias("total")))

    none = n * F.log1p(F.lit(-p))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), k), F.struct(none.alias("term"), none.alias("total")), add, lambda a: a.total)


def safe_cutoffs(labelled: DataFrame, max_loss: float = 0.02, risk: float = 0.05) -> DataFrame:
    """The strictest safe ``cutoff`` of each ``stratum``.

    ``labelled`` holds ``stratum`` and ``badness`` of documents known to be
    good.  With probability 1 - ``risk`` no stratum loses more than ``max_loss``
    of its good documents.  The strata share the risk (Bonferroni); within one,
    cutoffs are tested in a fixed order and the first failure ends the series,
    which needs no further correction.  A stratum with too few labels gets no
    cutoff.
    """
    counts = labelled.groupBy("stratum").agg(F.count("*").alias("n"), *(F.count(F.when(F.col("badness") > c, 1)).alias(f"over_{j}") for j, c in enumerate(CUTOFFS)))
    strata = counts.agg(F.count("*").alias("strata"))
    level = F.log(F.lit(risk) / F.col("strata"))
    lost = F.array(*(F.col(f"over_{j}") for j in range(len(CUTOFFS))))
    fails = F.transform(lost, lambda k: F.when(k > F.col("n") * max_loss, True).otherwise(log_binomial_tail(k, F.col("n"), max_loss) > F.col("level")))
    passed = F.when(F.array_contains("fails", True), F.array_position("fails", True) - 1).otherwise(len(CUTOFFS))
    tested = counts.join(strata).withColumn("level", level).withColumn("fails", fails).withColumn("passed", passed.cast("int"))
    return tested.select("stratum", "n", F.when(F.col("passed") > 0, F.get(F.array(*map(F.lit, CUTOFFS)), F.col("passed") - 1)).alias("cutoff"))


def apply_quality_rules(features: DataFrame, labels: DataFrame, max_loss: float = 0.02, risk: float = 0.05) -> DataFrame:
    """Add ``kept`` to the features of all documents; strata are the languages.

    ``features`` is read twice.  Odd input: a NULL language is a stratum of its
    own.  Documents without words fail the base rules.  Without labels, or with
    too few, only the base rules reject.  A label counts once for every row of
    its document.  An empty table gives an empty result.
    """
    rows = judged(features)
    good = labels.filter("quality = 1").select("doc_id").distinct()
    cutoffs = safe_cutoffs(rows.filter(~F.col("base_failed")).join(good, "doc_id").select(F.col("lang").alias("stratum"), "badness"), max_loss, risk)
    out = rows.join(cutoffs.select("stratum", "cutoff"), F.col("lang").eqNullSafe(F.col("stratum")), "left")
    return out.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("badness") <= F.col("cutoff"), F.lit(True))).drop("stratum")
