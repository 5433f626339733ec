"""Language identification that fuses text likelihood, declared language, address suffix and host priors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm import words as W
from clicklens.llm.storage import stored

BUCKETS = 1 << 15
TEXT_WEIGHT = 60  # neighbouring letters depend on each other, so a text counts as at most this many trigrams
DECLARED_TRUST, SUFFIX_TRUST = 0.8, 0.7  # how often a declaration or an address is right
HOST_WEIGHT = 5.0  # pages' worth of belief that a host takes from its domain, and a domain from all pages


def _trigrams(data: np.ndarray) -> np.ndarray:
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    if len(lower) < 3:
        return np.zeros(0, np.uint32)
    return ((lower[:-2] << 16 | lower[1:-1] << 8 | lower[2:]) * np.uint32(2654435769)) >> np.uint32(17)


@dataclass(frozen=True)
class LetterModel:
    """Log probabilities of hashed letter trigrams, one line per language."""

    languages: list[str]
    table: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Tempered log likelihood of every text under every language; 0 where there is no text."""
        data, offsets = W.text_bytes(texts)
        out = np.zeros((len(texts), len(self.languages)))
        row = 0
        while row < len(texts):
            last = min(len(texts), max(row + 1, int(np.searchsorted(offsets, offsets[row] + W.PIECE_BYTES, "right")) - 1))
            grams = _trigrams(data[offsets[row] : offsets[last]])
            start = np.minimum(offsets[row:last] - offsets[row], len(grams))
            n = np.clip(offsets[row + 1 : last + 1] - offsets[row:last] - 2, 0, None)
            for k in range(len(self.languages)):
                sums = np.concatenate([[0.0], np.cumsum(self.table[k][grams], dtype=np.float64)])
                out[row:last, k] = (sums[start + n] - sums[start]) * np.minimum(1.0, TEXT_WEIGHT / np.maximum(n, 1))
            row = last
        return out


def fit_letters(labelled: DataFrame, rows_per_language: int = 500) -> LetterModel:
    """Fit trigram tables on a sample of about ``rows_per_language`` rows with ``doc_id``, ``text`` and ``lang``.

    The sample goes to the driver; the bound keeps it at a few megabytes.  It
    is drawn by a hash of the id, so reruns agree.
    """
    rows = labelled.filter("lang is not null and length(text) > 2")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, rows_per_language / n))).otherwise(share)
    sample = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text").toArrow() if counts else None
    languages = sorted(counts)
    table = np.full((len(languages), BUCKETS), 0.5)
    if sample:
        for lang, text in zip(sample.column("lang"), sample.column("text").cast(pa.binary())):
            table[languages.index(lang.as_py())] += np.bincount(_trigrams(np.frombuffer(text.as_buffer(), np.uint8)), minlength=BUCKETS)
    return LetterModel(languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32))


def identify(rows: DataFrame, model: LetterModel, text: Column, declared: Column, suffix: Column, host: Column, least: float = 0.5) -> DataFrame:
    """Add ``language`` and ``probability`` to ``rows``.

    Text, declaration and address suffix give a first belief per row.  Summed
    by host they give the host's prior, smoothed by that of its domain and of
    all rows; a row's own belief is left out of its host's.  ``language`` is
    NULL where no language reaches ``least`` or the text has no letter.

    Odd input: NULL or unknown evidence says nothing.  Rows that repeat are
    judged one by one.  Columns already named ``language`` or ``probability``
    are replaced.  An empty table gives an empty result.
    """
    languages, n = model.languages, len(model.languages)
    if not n:
        return rows.withColumn("language", F.lit(None).cast("string")).withColumn("probability", F.lit(None).cast("double"))

    @F.arrow_udf("array<double>")
    def belief(texts: pa.Array, declared: pa.Array, suffix: pa.Array) -> pa.Array:
        total = model.likelihoods(texts)
        for column, trust in ((declared, DECLARED_TRUST), (suffix, SUFFIX_TRUST)):
            says = np.array([languages.index(x) if x in languages else -1 for x in column.to_pylist()], int)
            known = np.flatnonzero(says >= 0)
            total[known, says[known]] += np.log(trust * max(n - 1, 1) / (1 - trust))
        p = np.exp(total - total.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(p) * n + 1, n), pa.int32()), pa.array(p.ravel()))

    names = rows.drop("language", "probability").columns
    seen = rows.select(
        *(F.col("`" + c.replace("`", "``") + "`").alias(f"c{i}") for i, c in enumerate(names)),
        F.coalesce(host, F.lit("")).alias("_host"),
        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_letters"),
        belief(text, declared, suffix).alias("_p"),
    )
    sums = lambda: (F.sum(F.get("_p", F.lit(k))).alias(f"_{k}") for k in range(n))
    add = lambda: (F.sum(f"_{k}").alias(f"_{k}") for k in range(n))
    total = lambda: F.array(*(F.col(f"_{k}") for k in range(n)))
    hosts = stored(seen.filter("_letters").groupBy("_host").agg(*sums()).withColumn("_domain", F.regexp_extract("_host", r"([^.]*\.)?[^.]*$", 0)), "language-hosts")
    everywhere = hosts.agg(*add()).select(total().alias("_all"))
    smooth = lambda own, above: F.zip_with(own, above, lambda c, a: (F.greatest(c, F.lit(0.0)) + HOST_WEIGHT * a))
    share = lambda c: F.transform(c, lambda x: x / F.aggregate(c, F.lit(0.0), lambda s, y: s + y))
    domains = hosts.groupBy("_domain").agg(*add()).select("_domain", total().alias("_sum")).join(everywhere).select("_domain", share(smooth(F.col("_sum"), share(F.col("_all")))).alias("_above"))
    priors = stored(hosts.select("_host", "_domain", total().alias("_own")).join(domains, "_domain").select(F.col("_host").alias("_at"), "_own", "_above"), "language-priors")
    found = seen.join(priors, F.col("_host") == F.col("_at"), "left")
    prior = smooth(F.zip_with("_own", "_p", lambda c, p: c - p), F.col("_above"))
    found = found.withColumn("_post", F.zip_with("_p", prior, lambda p, q: p * q))
    best = F.array_max("_post")
    found = found.withColumn("probability", best / F.aggregate("_post", F.lit(0.0), lambda s, y: s + y))
    name = F.get(F.array(*map(F.lit, languages)), (F.array_position("_post", best) - 1).cast("int"))
    found = found.withColumn("language", F.when(F.col("_letters") & (F.col("probability") >= least), name))
    return found.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(names)), "language", "probability")


def identify_pages(pages: DataFrame, model: LetterModel) -> DataFrame:
    """Language of web pages (``url``, ``html``): visible text, ``lang`` of the markup, address suffix and host."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    folder = F.lower(F.regexp_extract("url", r"^\w+://[^/]+/([A-Za-z]{2})(?:[/?#]|$)", 1))
    top = F.regexp_extract(host, r"\.([a-z]{2})$", 1)
    return identify(pages, model, visible, declared, F.when(folder != "", folder).otherwise(top), host)


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` whose language can be told, with ``lang`` set to it; the source takes the place of the host.

    All other columns stay as they are, whatever their names.
    """
    rows, none = docs.select(F.struct("*").alias("doc")), F.lit(None).cast("string")
    found = identify(rows, fit_letters(docs), F.col("doc.text"), F.col("doc.lang"), none, F.col("doc.source"))
    return found.filter("language is not null").select(F.col("doc").withField("lang", F.col("language")).alias("doc")).select("doc.*")
