"""Allow and block lists for urls, held in cascades of Bloom filters.

The first filter of a cascade holds the listed keys, the second the keys of the
corpus that the first lets pass wrongly, the third the listed keys that the
second holds wrongly, and so on until no key of the corpus is left.  So the
answer is exact for every key of the corpus, and urls are judged where they are,
without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.bloom import KEYS_PER_WORD, MOST_WORDS, BloomFilter, bloom_filter, holds_hash, key_hash
from clicklens.llm.storage import stored

BLOCK_KEYS = KEYS_PER_WORD * MOST_WORDS  # listed keys of one cascade; longer lists are searched block by block
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
UNWANTED_WORDS = ("ads", "adult", "bets", "betting", "casino", "gambling", "pills", "porn", "spam", "xxx")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both are empty if it is NULL or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def url_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Keys that can list a url, the longest first: its host or a domain above it, then the start of its path.

    ``lengths`` are the lengths of path starts to look for.  Of equally long
    keys the one with the longer host comes first.
    """
    names = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    key = lambda start: F.transform(domains, lambda d: F.struct(F.length(start) + F.length(d), F.length(d), F.concat(d, start).alias("key")))
    keys = F.concat(*(key(F.substring(path, 1, n)) for n in lengths))  # a shorter path gives its whole length
    return F.transform(F.sort_array(keys, asc=False), lambda k: k.key)


def cascade(listed: DataFrame, corpus: DataFrame) -> list[BloomFilter]:
    """Filters that tell exactly which keys of ``corpus`` are in ``listed``; both have the one column ``key``.

    A key is listed if the first filter that does not hold it stands at an even
    place (counting from 1), or if all hold it and their number is odd.  Only
    keys that the first filter holds are shuffled.
    """
    levels = [bloom_filter(listed, listed.count())]
    seen = stored(corpus.filter(levels[0].holds(F.col("key"))).distinct(), "url-keys")
    inside = stored(seen.join(listed, "key", "left_semi"), "url-keys")
    other = stored(seen.join(listed, "key", "left_anti"), "url-keys")
    while n := other.count():
        levels.append(bloom_filter(other, n, len(levels)))
        inside, other = other, stored(inside.filter(levels[-1].holds(F.col("key"))), "url-keys")
    return levels


def _first_listed(levels: list[BloomFilter]):
    """A function from the hashes of a row's keys, one per key and level, to the place of the first listed key or -1."""
    words = [level.words() for level in levels]

    @F.arrow_udf("int")
    def first(rows: pa.Array) -> pa.Array:
        hashes = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(words))
        listed = np.zeros(len(hashes), bool)
        for k in reversed(range(len(words))):
            listed = holds_hash(words[k], np.ascontiguousarray(hashes[:, k])) & ~listed
        end = np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False)) // len(words)
        start = np.concatenate([[0], end[:-1]])
        places = np.append(np.flatnonzero(listed), len(hashes))
        found = places[np.searchsorted(places, start)]
        return pa.array(np.where(found < end, found - start, -1).astype(np.int32))

    return first


def match_urls(urls: DataFrame, entries: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the longest entry that fits the url of a row with ``host`` and ``path``, or NULL.

    ``entries`` holds the columns ``host`` and ``path``.  An entry fits its host
    and all subdomains, if the url's path starts with the entry's.  Entries are
    given back as host and path in one.

    Odd input: NULL in an entry reads as empty; repeated entries count once.  An
    empty list fits no url.
    """
    text = lambda c: F.coalesce(c, F.lit(""))
    fits = F.coalesce(F.col("path").startswith("/") | (F.col("path") == ""), F.lit(True))  # no url's path starts otherwise
    listed = stored(entries.filter(fits).select(F.concat(text(F.col("host")), text(F.col("path"))).alias("key"), F.length(text(F.col("path"))).alias("n")).distinct(), "url-list")
    lengths = sorted(r.n for r in listed.select("n").distinct().collect())  # no more than the longest path has characters
    if not lengths:
        return urls.withColumn(name, F.lit(None).cast("string"))
    listed = listed.select("key").distinct()
    keys = url_keys(F.col("host"), F.col("path"), lengths)
    blocks = -(-listed.count() // BLOCK_KEYS)
    out = urls.withColumn(name, F.lit(None).cast("string"))
    for block in range(blocks):
        here = lambda key: F.pmod(F.xxhash64(key), F.lit(blocks)) == block
        levels = cascade(listed.filter(here(F.col("key"))), urls.select(F.explode(keys).alias("key")).filter(here(F.col("key"))))
        own = F.filter(keys, here) if blocks > 1 else keys
        hashes = F.flatten(F.transform(own, lambda key: F.array(*(key_hash(key, k) for k in range(len(levels))))))
        out = out.withColumn("_place", _first_listed(levels)(hashes)).withColumn("_found", F.when(F.col("_place") >= 0, F.get(own, "_place")))
        longer = F.length("_found") > F.coalesce(F.length(name), F.lit(-1))
        out = out.withColumn(name, F.when(longer, F.col("_found")).otherwise(F.col(name))).drop("_place", "_found")
        if blocks > 1:
            out = stored(out, "url-matches")
    return out


def hosts_with_words(urls: DataFrame, words: Sequence[str]) -> DataFrame:
    """Entries for all hosts of the corpus that carry one of ``words`` between dots and hyphens."""
    listed = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words)))
    return urls.filter(listed).select("host", F.lit("").alias("path")).distinct()


def judge_urls(pages: DataFrame, rules: DataFrame, unwanted_words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` holds ``host``, ``path`` and ``action`` (``allow`` or ``block``).
    The longest rule that fits decides; if it is listed with both actions, the
    page is blocked.  Where none fits, pages of hosts with an unwanted word in
    their name are blocked and all others allowed.

    Odd input: a NULL url, or one without ``://``, has no host and no path and
    is allowed unless a rule without a host says otherwise.  Rows that repeat
    are judged alike.  Columns of the same names are replaced.  An empty table
    gives an empty result.
    """
    host, path = split_url(F.col("url"))
    names = pages.drop("host", "path", "rule", "verdict").columns
    urls = pages.select(F.struct(*(F.col("`" + c.replace("`", "``") + "`") for c in names)).alias("page"), host.alias("host"), path.alias("path"))
    hosts = hosts_with_words(urls.select("host"), unwanted_words)
    for name, entries in (("blocked", rules.filter("action = 'block'")), ("allowed", rules.filter("action = 'allow'")), ("unwanted", hosts)):
        urls = match_urls(urls, entries, name)
    size = lambda c: F.coalesce(F.length(c), F.lit(-1))
    by_rule = F.when(size("blocked") >= size("allowed"), "block").otherwise("allow")
    verdict = F.when(F.coalesce("blocked", "allowed").isNotNull(), by_rule).when(F.col("unwanted").isNotNull(), "block").otherwise("allow")
    return urls.select("page.*", "host", "path", F.when(by_rule == "block", F.col("blocked")).otherwise(F.col("allowed")).alias("rule"), verdict.alias("verdict"))
