import math
import re
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import functions as F

from clicklens.llm import mixing, quality, sharding


def water_fill(sizes, weights, budget, repeats):
    """Deal the budget by weight again and again, closing sources that are full."""
    target, open_ = {}, dict(sizes)
    while open_:
        level = (budget - sum(target.values())) / sum(weights[s] for s in open_)
        full = [s for s in open_ if repeats * sizes[s] < weights[s] * level]
        if not full:
            return target | {s: weights[s] * level for s in open_}
        for s in full:
            target[s] = repeats * open_.pop(s)
    return target


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "abcdef"[min(5, int(rng.exponential(1.2)))], int(rng.integers(0, 40))) for i in range(4000)] + [(i, None, 7) for i in range(60)] + [(None, "a", 5), (None, "a", 5)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(sizes).collect()
    assert len(got) == len(rows)
    total = defaultdict(int)
    for _, s, n in rows:
        total[s] += n
    order = sorted(total, key=lambda s: (s is None, s or ""))
    want = water_fill(total, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 1.5 * sum(total.values()), 2)
    taken = defaultdict(int)
    for r in got:
        taken[r.source] += r.times * r.size
        assert r.source_size == total[r.source] and abs(r.target - want[r.source]) < 1e-6 and 0 <= r.times <= 2
    assert all(abs(taken[s] - want[s]) <= 80 for s in total)
    assert 0 <= 1.5 * sum(total.values()) - sum(taken.values()) <= 40
    assert Counter(mixing.mix(sizes.repartition(7)).collect()) == Counter(got)
    assert mixing.mix(sizes.limit(0)).count() == 0


def test_mixed_documents_repeat_as_planned(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 9), "ab"[i % 2], i) for i in range(300)] + [(None, None, None, 0)], "doc_id long, text string, source string, times int")
    plan = {r.doc_id: r.times for r in mixing.mix(mixing.word_sizes(docs)).collect()}
    got = mixing.mixed_documents(docs)
    assert got.columns == docs.columns
    assert Counter(r.doc_id for r in got.collect()) == Counter({k: v for k, v in plan.items() if v})


def test_smallest_capacity():
    rng = np.random.default_rng(2)
    for _ in range(60):
        sizes, k = rng.integers(1, 30, rng.integers(1, 9)), int(rng.integers(1, 5))
        best = {0: 0}
        for _ in range(k):  # all ways to place one more shard
            best = {e: min(max(best[s], int(sizes[s:e].sum())) for s in best if s <= e) for e in range(len(sizes) + 1)}
        cuts = [0, *sharding.minimax_cuts(sizes, k).tolist(), len(sizes)]
        assert max(int(sizes[a:b].sum()) for a, b in zip(cuts, cuts[1:])) == best[len(sizes)]


def test_a_heavy_group_leaves_no_shard_empty():
    sizes = np.full(3000, 100)
    sizes[1000] = 150_000  # a third of all bytes
    cuts = [0, *sharding.minimax_cuts(sizes, 8).tolist(), len(sizes)]
    got = sorted(int(sizes[a:b].sum()) for a, b in zip(cuts, cuts[1:]))
    assert got[-1] == 150_000 and got[0] >= 39_900 and got[-2] <= 50_100


def test_smallest_shard_is_as_large_as_it_can_be():
    rng = np.random.default_rng(4)
    for _ in range(60):
        sizes, k = rng.integers(1, 30, rng.integers(1, 9)), int(rng.integers(1, 5))
        ways = [[0, *c, len(sizes)] for c in combinations_with_replacement(range(len(sizes) + 1), k - 1)]
        best = max((-max(x), min(x)) for x in ([int(sizes[a:b].sum()) for a, b in zip(w, w[1:])] for w in ways))
        cuts = [0, *sharding.minimax_cuts(sizes, k).tolist(), len(sizes)]
        got = [int(sizes[a:b].sum()) for a, b in zip(cuts, cuts[1:])]
        assert (-max(got), min(got)) == best


def test_shards_keep_equal_texts_and_number_rows(spark):
    rows = [(i, f"text {i % 700} " * (1 + i % 5)) for i in range(3000)] + [(None, None), (None, None), (1, "")]
    docs = sharding.with_size_and_hash(spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("x")))
    got = sharding.assign_shards(docs, 8).collect()
    place, slots, size = defaultdict(set), defaultdict(list), Counter()
    for r in got:
        place[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert len(got) == len(rows) and all(len(s) == 1 for s in place.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.05 * sum(size.values()) / 8 and set(size) == set(range(8))
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def features(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = Counter(zip(w, w[1:], w[2:]))
    repeat = {p for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for p in range(i, i + 3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeat)


def test_features_are_those_of_a_direct_count(spark, tiny):
    odd = [(-1, None, None), (-2, "", None), (-3, "a b c a b c a", "en"), (-4, "x\n\nx\n x\nx\x0b#é", "en"), (-5, "one", None), (-6, "a a a a", "en")]
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text", "lang").union(spark.createDataFrame(odd, "doc_id long, text string, lang string"))
    want = {r.doc_id: features(r.text) for r in docs.collect()}
    got = {r.doc_id: tuple(r)[2:] for r in quality.text_features(docs).collect()}
    assert got == want


def test_binomial_tail_and_cutoffs(spark):
    cases = [(0, 10, 0.02), (3, 400, 0.02), (12, 900, 0.02), (40, 100000, 0.001)]
    for k, n, p in cases:
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)) for i in range(k + 1))
        got = spark.range(1).select(quality.log_binomial_tail(F.lit(k).cast("long"), F.lit(n), p)).first()[0]
        assert abs(math.exp(got) - exact) < 1e-9
    rows = [("a", 0.6 if i % 100 else 1.23) for i in range(3000)] + [("few", 0.1)] * 20 + [(None, 0.1)] * 3000
    got = {r.stratum: r.cutoff for r in quality.safe_cutoffs(spark.createDataFrame(rows, "stratum string, badness double")).collect()}
    assert got == {"a": 0.6, "few": None, None: 0.5}


def test_good_documents_stay(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.apply_quality_rules(quality.text_features(docs), labels)
    good = judged.join(labels.filter("quality = 1"), "doc_id").filter("not base_failed")
    assert judged.count() == docs.count() and good.filter("not kept").count() <= 0.02 * good.count()
