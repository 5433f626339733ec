import hashlib
import re

from clicklens.llm import substrings
from clicklens.llm.substrings import remove_repeats


def brute_force(rows, length):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, w in words:
        for s in range(len(w) - length + 1):
            k = tuple(w[s : s + length])
            first[k] = min(first.get(k, float("inf")), order(i))
    out = []
    for i, w in words:
        gone = {p for s in range(len(w) - length + 1) if first[tuple(w[s : s + length])] < order(i) for p in range(s, s + length)}
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        out.append((i, len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_repeats_are_those_of_a_direct_search(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, passage), (2, f"début {passage}\nfin"), (3, " ".join(f"w{i}" for i in range(5, 17))), (4, None), (5, ""), (None, passage), (6, "a b c " * 40), (7, "a b c " * 9), (8, passage), (8, passage), (8, f"x y {passage} z"), (0, "w9 " + " ".join(f"w{i}" for i in range(9, 24)))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int")
    for size in (3_000_000, 7):  # the second makes many groups with long prefixes
        got = sorted((tuple(r) for r in remove_repeats(docs, group_suffixes=size).collect()), key=str)
        assert got == brute_force(rows, 13)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_whole_table(spark, tiny, monkeypatch):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    want = brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()], 13)
    assert sorted((tuple(r) for r in remove_repeats(docs).collect()), key=str) == want
    monkeypatch.setattr(substrings, "MOST_BINS", 4)  # as for a corpus far larger than the table of prefixes
    groups, n_last = substrings.prefix_groups(docs.select("doc_id", "doc_id", "text"), 13, 2000)
    assert (groups == -1).all() and n_last > 10
    assert sorted((tuple(r) for r in remove_repeats(docs, group_suffixes=2000).collect()), key=str) == want
