import random
import re
from collections import Counter, defaultdict

import pytest

from clicklens.llm import divergence as D

LOWER = {c: c + 32 for c in range(65, 91)}


def direct(rows, least, top):
    """All sources, terms and pairs one by one, with whole numbers."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang = lang or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang, source or ""].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang in {k for k, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (k, s), c in counts.items() if k == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[u] for u in kept) + 2 * len(kept)) for t in kept} for s, c in groups.items()}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        whole = share.pop(None)
        for s, p in share.items():
            pairs = [(o, sum(f(p[t], q[t]) for t in kept)) for o, q in share.items() if o != s]
            terms = [(t, f(p[t], whole[t])) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, v, r + 1) for r, (item, v) in enumerate(found) if part == "pair" or r < top}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [rng.choice("abcÉéÄ") + rng.choice("xyzXß") * rng.randint(1, 3) for _ in range(60)] + ["été"]
    text = lambda: rng.choice([" ", "\n", ", 7 "]).join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 30)))
    made = [(text(), rng.choice(["en", "de", None]), f"s{int(rng.expovariate(0.6))}") for _ in range(500)]
    hot = [(text(), "en", f"s{i % 4}") for i in range(3) for _ in range(90)]
    return made + hot + made[:40] + [(None, "en", None), ("", "en", "empty"), ("only here", "fr", "x"), ("only there", "fr", "y"), (None, None, None), ("abc " * 200_000, "en", "long")]


def test_equals_direct_count(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    want = direct(rows, 10, 10)
    for tile in ((D.TILE_SOURCES, D.TILE_TERMS), (3, 7)):
        monkeypatch.setattr(D, "TILE_SOURCES", tile[0])
        monkeypatch.setattr(D, "TILE_TERMS", tile[1])
        got = D.source_divergence(docs).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want
    assert D.source_divergence(docs.limit(0)).isEmpty()


def test_copies_are_read_once(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    texts = D.collapsed_texts(docs).collect()
    assert len(texts) == len({(t or "", k or "") for t, k, _ in rows})
    assert sum(c.n for t in texts for c in t.copies) == len(rows)
