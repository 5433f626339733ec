import re

from clicklens.llm.phrases import build_index, contamination, drop_contaminated, find_phrases


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    out = []
    for i, text in docs:
        w, hit, names = words(text), set(), set()
        for name, item in items:
            q = words(item)
            n = min(window, len(q))
            parts = {tuple(q[k : k + n]) for k in range(len(q) - n + 1)} if q else set()
            for s in range(len(w) - n + 1):
                if tuple(w[s : s + n]) in parts:
                    hit |= set(range(s, s + n))
                    names.add(str(name))
        out.append((i, len(w), len(hit), len(names), sorted(names), bool(hit)))
    return sorted(out, key=str)


def test_hits_are_those_of_a_direct_search(spark):
    items = [(1, "Alpha beta, gamma delta eta theta iota kappa lambda mu nu xi."), (2, "short one"), (3, None), (10, ""), (11, "a a a a a a a a a a a a")]
    docs = [(1, "x alpha-BETA gamma delta eta theta iota kappa lambda mu! nu xi alpha"), (2, "a short. One short one"), (3, None), (None, "a " * 25), (4, "é alpha beta gamma delta"), (4, "one short"), (5, "one short"), (5, "one short")]
    d = spark.createDataFrame([(*r, "z") for r in docs], "doc_id long, text string, segment string")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((tuple(r) for r in contamination(d, b).collect()), key=str) == brute_force(docs, items, 10)
    assert contamination(d.limit(0), b).count() == 0
    assert sorted(r.text or "" for r in drop_contaminated(d, b).collect()) == sorted(["", "é alpha beta gamma delta", "one short", "one short", "one short"])


def test_proximity_takes_any_order_within_reach(spark):
    d = spark.createDataFrame([(1, "red big old fox"), (2, "fox a b c d red"), (3, "red"), (4, "fox red")], "doc_id long, text string")
    q = spark.createDataFrame([(1, "red fox")], "item_id long, text string")
    found = find_phrases(build_index(d), q, near=3)
    assert sorted({r.doc_id for r in found.collect()}) == [1, 4]


def test_whole_table(spark, tiny):
    d, b = (spark.read.parquet(f"{tiny}/{t}.parquet") for t in ("documents", "benchmark"))
    want = brute_force([tuple(r) for r in d.select("doc_id", "text").collect()], [tuple(r) for r in b.collect()], 10)
    got = sorted((tuple(r) for r in contamination(d, b).collect()), key=str)
    assert got == want and any(r[5] for r in got)
