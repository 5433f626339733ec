import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clicklens.llm.languages import BUCKETS, TEXT_WEIGHT, LetterModel, fit_letters, identify, identify_pages, keep_identified


def test_held_out_texts_are_identified_without_their_label(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    none = F.lit(None).cast("string")
    model = fit_letters(docs.filter("doc_id % 2 = 0"), 100)
    found = identify(docs.filter("doc_id % 2 = 1"), model, F.col("text"), none, none, none)
    right, n = found.agg(F.avg((F.col("lang") == F.coalesce("language", F.lit(""))).cast("int")), F.count("*")).first()
    assert n > 400 and right > 0.97


def test_long_texts_count_to_their_end():
    model = LetterModel(["en", "fr"], np.repeat(np.array([[-10.3], [-10.4]], np.float32), BUCKETS, axis=1))
    got = model.likelihoods(pa.array(["some words " * 2_000_000]))
    assert np.allclose(got / TEXT_WEIGHT, [[-10.3, -10.4]], atol=1e-4)


def test_pages_follow_their_folder(spark, sf001):
    docs, pages = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "pages"))
    found = identify_pages(pages, fit_letters(docs))
    assert found.count() == pages.count()
    assert found.agg(F.avg((F.regexp_extract("url", r"\w/([a-z]{2})/", 1) == F.col("language")).cast("int"))).first()[0] > 0.95


def test_host_prior_decides_where_the_text_does_not(spark):
    text = {"en": "the house and the garden that they saw with the others", "fr": "la maison et le jardin que les autres ont vu avec nous"}
    docs = spark.createDataFrame([(i, text[k], k) for i, k in enumerate(["en", "fr"] * 20)], "doc_id long, text string, lang string")
    rows = [(i, text["fr"], "a.x.fr") for i in range(9)] + [(9, "ok", "a.x.fr"), (10, "ok", "b.x.fr"), (11, None, "a.x.fr"), (12, "12 %", None), (None, text["en"], None)]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, text string, host string, language string")
    none = F.lit(None).cast("string")
    got = {r.page_id: r.language for r in identify(pages, fit_letters(docs), F.col("text"), none, none, F.col("host")).collect()}
    assert got == {**{i: "fr" for i in range(11)}, 11: None, 12: None, None: "en"}
    assert identify(pages, fit_letters(docs.limit(0)), F.col("text"), none, none, none).filter("language is null").count() == len(rows)


def test_rejected_documents_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = docs.limit(1).select(F.lit(-1).cast("long").alias("doc_id"), F.lit("123 --").alias("text"), *docs.columns[2:])
    kept = keep_identified(docs.select("doc_id", "text", *docs.columns[2:]).union(odd))
    assert kept.filter("doc_id = -1").count() == 0 and kept.count() > 0.99 * docs.count()


def test_further_columns_of_pages_stay(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").selectExpr("*", "url as _host", "url as c0", "url as `a.b`", "1 as language")
    out = identify_pages(pages, fit_letters(spark.read.parquet(f"{sf001}/documents.parquet")))
    assert out.columns == [*pages.columns[:-1], "language", "probability"]
    assert out.filter("_host = url and c0 = url and `a.b` = url").count() == pages.count()
