import random
import re

from pyspark.sql import functions as F

from clicklens.llm import jobs
from clicklens.llm import url_filters as U


def judged(url, rules, words):
    """The longest fitting rule and the verdict, rule by rule."""
    found = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[2]), found[3]) if found else ("", "")
    fits = [(len(h + p), len(h), a == "block", h + p) for h, p, a in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        *_, blocked, rule = max(fits, key=lambda f: (f[0], f[2]))
        return host, path, rule, "block" if blocked else "allow"
    return host, path, None, "block" if set(re.split("[.-]", host)) & set(words) else "allow"


def test_verdicts_equal_those_rule_by_rule(spark):
    rng = random.Random(3)
    names = ["a", "bb", "ads", "net", "x-spam", "org", "É"]
    host = lambda: ".".join(rng.choices(names, k=rng.randint(1, 4)))
    path = lambda: "".join(rng.choices(["/", "/en", "/de/", "x", "é"], k=rng.randint(0, 4)))
    urls = [f"http{rng.choice(['', 's'])}://{host().upper() if rng.random() < 0.2 else host()}{path()}{rng.choice(['', '?q=/en/://b', '#t'])}" for _ in range(1500)]
    urls += [None, "", "no address", "://", "http://", "http:///en/", "http://net./en", "http://a:80/", "HTTP://A.NET\n/en"]
    rules = list({(host(), path() or "/", rng.choice(["allow", "block"])) for _ in range(60)})
    words = ["ads", "spam"]
    pages = spark.createDataFrame([(u, "mine", str(i)) for i, u in enumerate(urls)], "url string, page string, rule string")
    got = U.judge_urls(pages, spark.createDataFrame(rules * 2, "host string, path string, action string"), words)
    assert got.columns == ["url", "page", "host", "path", "rule", "verdict"]
    rows = got.collect()
    assert len(rows) == len(urls) and {r.page for r in rows} == {"mine"}
    for r in rows:
        want = judged(r.url, rules, words)
        if want[2] and (r.rule != want[2]):  # two rules of equal length
            assert len(r.rule) == len(want[2])
            continue
        assert (r.host, r.path, r.rule, r.verdict) == want, r.url
    assert U.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, action string")).isEmpty()


def test_cascade_is_exact_and_blocks_agree(spark, monkeypatch):
    corpus = spark.range(60_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = spark.range(0, 90_000, 7).select(F.concat(F.lit("k"), "id").alias("key"))
    assert len(U.cascade(listed, corpus)) > 1
    urls = corpus.select("key", F.concat("key", F.lit(".net")).alias("host"), F.lit("/").alias("path"))
    entries = listed.select(F.concat("key", F.lit(".net")).alias("host"), F.lit("/").alias("path"))
    want = {f"k{i}" for i in range(0, 60_000, 7)}
    for keys in (U.BLOCK_KEYS, 5_000):
        monkeypatch.setattr(U, "BLOCK_KEYS", keys)
        found = U.match_urls(urls, entries, "hit").filter("hit = host || '/'").collect()
        assert {r.key for r in found} == want and len(found) == len(want)


def test_job_judges_every_page(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()
    got = jobs.url_verdicts(spark, odd).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((p.page_id, *judged(p.url, U.RULES, U.UNWANTED_WORDS)) for p in pages), key=str)
