import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import katz


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


class DirectModel:
    """The same model with dictionaries, adding up over followers and not over occurrences."""

    def __init__(self, texts, order):
        self.words = Counter(x for t in texts for x in tokens(t))
        self.n = sum(self.words.values())
        count = lambda c: np.array([0, *(sum(v == r for v in c.values()) for r in range(1, katz.CUTOFF + 2))])
        star = lambda c, d: c * (d[c] if c <= katz.CUTOFF else 1.0)
        d = katz.discounts(count(self.words))
        free = self.n - sum(star(c, d) for c in self.words.values())
        size = self.n if free > 1e-9 else self.n + 1
        self.p1 = defaultdict(lambda: (free if free > 1e-9 else 1) / size, {w: star(c, d) / size for w, c in self.words.items()})
        self.after, self.size, self.alpha = defaultdict(dict), {}, {}
        for k in range(1, order):
            grams = Counter(g for t in texts for g in self.grams(tokens(t), k))
            d = katz.discounts(count(grams))
            total = Counter()
            for (h, w), c in grams.items():
                self.after[h][w] = star(c, d)
                total[h] += c
            for h, n in total.items():
                f = self.after[h]
                self.size[h] = n if n - sum(f.values()) > 1e-9 * n else n + 1
                self.alpha[h] = (1 - sum(f.values()) / self.size[h]) / (1 - sum(self.p(h[1:], w) for w in f))

    @staticmethod
    def grams(w, k):
        """Every token with the ``k`` before it."""
        padded = [None] * k + w
        return [(tuple(padded[i : i + k]), x) for i, x in enumerate(w)]

    def p(self, h, w):
        if not h:
            return self.p1[w]
        if w in self.after.get(h, {}):
            return self.after[h][w] / self.size[h]
        return self.alpha.get(h, 1.0) * self.p(h[1:], w)


def check(docs, got, order=2):
    model = DirectModel([t for _, t, held in docs if not held], order)
    for h in [*list(model.after)[:50], *list(model.after)[-50:], ("never seen",) * (order - 1)]:
        assert sum(model.p(h, w) for w in [*model.words, "\0unseen"]) == pytest.approx(1)
    want = []
    for i, t, held in docs:
        w = tokens(t)
        base = sum(math.log10((model.words[x] + 0.1) / (model.n + 0.1 * (len(model.words) + 1))) for x in w)
        want.append((i, bool(held), len(w), sum(model.words[x] > 0 for x in w), model.n, base, sum(math.log10(model.p(h, x)) for h, x in model.grams(w, order - 1))))
    key = lambda r: (str(r[0]), *r[1:4], round(r[5], 3))
    for a, b in zip(sorted(map(tuple, got), key=key), sorted(want, key=key), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_odd_rows(spark, order):
    docs = [(1, "The cat the dog the cat", False), (2, None, False), (None, "", True), (3, "a CAT sat\n", True), (3, "a CAT sat\n", True), (4, "dog dog dog", None)]
    frame = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, held_out boolean, block string")
    check(docs, katz.score_texts(frame, order).collect(), order)
    assert katz.score_texts(frame.limit(0)).count() == 0


@pytest.mark.parametrize("order", [2, 3])
def test_whole_table_in_many_blocks_and_parts(spark, tiny, monkeypatch, order):
    monkeypatch.setattr(katz, "PART_REQUESTS", 9000)
    frame = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text", (F.col("doc_id") % 7 == 0).alias("held_out")).repartition(5)
    got = katz.score_texts(frame, order).collect()
    check([tuple(r) for r in frame.collect()], got, order)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_counts_take_no_more_bytes_than_the_corpus_needs():
    assert katz.count_type(2**32 - 1) is np.uint32 and katz.count_type(2**32) is np.int64
