from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from clicklens.llm import bagminhash as B
from clicklens.llm import near_duplicates
from clicklens.llm import words as W
from clicklens.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes


def bag(text, n=5):
    w = (text or "").split()
    return Counter(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if w else Counter()


def similarity(a, b):
    both = sum((a & b).values())
    return both / max(1, sum(a.values()) + sum(b.values()) - both)


def classes(rows, least=0.8):
    """Components of all pairs, by comparing every text with every other that shares a shingle."""
    bags, at, root = [bag(t) for _, t in rows], defaultdict(list), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, b in enumerate(bags):
        for j in {j for s in b for j in at[s]}:
            if find(i) != find(j) and similarity(b, bags[j]) >= least:
                root[max(find(i), find(j))] = min(find(i), find(j))
        for s in b:
            at[s].append(i)
    return {rows[i][0]: min(rows[j][0] for j in range(len(rows)) if find(j) == find(i)) for i in range(len(rows))}


def test_signatures_estimate_weighted_similarity():
    rng, errors = np.random.default_rng(3), []
    for _ in range(20):
        a = rng.integers(0, 8, 200).astype(str).tolist()
        b = a[:120] + rng.integers(0, 8, 80).astype(str).tolist()
        (piece,) = W.pieces(pa.array([" ".join(a), " ".join(b)]), W.SPACED)
        s = B.signatures(*B.shingles(piece, 2), 2, 1000)
        errors.append((s[0] == s[1]).mean() - similarity(bag(" ".join(a), 2), bag(" ".join(b), 2)))
    assert abs(np.mean(errors)) < 0.015 and np.abs(errors).max() < 0.06


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(5, long), (3, long + " end"), (9, "start " + long), (None, long), (7, None), (8, ""), (2, "a b"), (4, "a  b"), (6, "other words stand here alone"), (6, "other words stand here alone")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    got = Counter((r.doc_id, r.class_id) for r in near_duplicate_classes(docs).collect())
    assert got == Counter({(5, 3): 1, (3, 3): 1, (9, 3): 1, (None, 3): 1, (7, 7): 1, (8, 8): 1, (2, 2): 1, (4, 2): 1, (6, 6): 2})
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 6, 7, 8]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_classes_are_those_of_all_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == classes([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_copies_of_an_absent_text_keep_all_links(spark):
    rng, original = np.random.default_rng(5), [f"w{i}" for i in range(400)]
    rows = []
    for i in range(300):  # made-up edits: each copy has 3 to 9 words replaced
        words = original.copy()
        for at in rng.choice(400, rng.integers(3, 10), replace=False):
            words[at] = f"edit{i}"
        rows.append((i, " ".join(words)))
    want = classes(rows)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert 1 < len(set(want.values())) < 300 and got == want


def test_blocks_find_the_same_links(spark, monkeypatch):
    rng, rows = np.random.default_rng(6), []
    for i in range(60):  # made-up edits
        words = [f"w{k}" for k in range(200)]
        for at in rng.choice(200, rng.integers(2, 6), replace=False):
            words[at] = f"edit{i}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 12_000)
    monkeypatch.setattr(near_duplicates, "SLICE", 64)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == classes(rows)
