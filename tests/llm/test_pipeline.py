from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicklens.llm.phrases import contamination


def test_stages_take_effect(spark, tiny):
    docs = raw = spark.read.parquet(f"{tiny}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, tiny), "stage")
        assert docs.columns == raw.columns, name
        assert docs.select("doc_id", "text").subtract(before.select("doc_id", "text")).isEmpty()
    found = corpus_pipeline.run(spark, tiny)
    assert Counter(r.doc_id for r in found.collect()) == Counter(r.doc_id for r in docs.collect())
    benchmark = spark.read.parquet(f"{tiny}/benchmark.parquet")
    assert contamination(found, benchmark).filter("contaminated").isEmpty()
    assert set(found.columns) == {*raw.columns, "shard", "slot"}


def test_odd_table(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 300


NAMES = ["language", "probability", "doc", "row", "node", "size", "text_hash", "shard_size", "times", "finish", "item_id", "count", "a.b", "_id", "_hash", "_row", "_key", "_host", "_p", "_at", "_slice", "_value", "_turn", "d", "g"]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=lambda s: s.__name__)
def test_further_columns_pass_through_every_stage(spark, tiny, stage):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    more = docs.select("*", *(F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in NAMES))
    out = stage(spark, more, tiny)
    assert out.columns[: len(more.columns)] == more.columns
    wrong = [F.count_if(~F.col(f"`{n}`").eqNullSafe(F.concat(F.lit(n), F.col("doc_id").cast("string")))) for n in NAMES]
    assert out.count() > 0 and set(out.agg(*wrong).first()) == {0}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=lambda s: s.__name__)
def test_empty_and_null_tables(spark, tiny, stage):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    assert stage(spark, docs.limit(0), tiny).count() == 0
    nulls = spark.createDataFrame([tuple(None for _ in docs.columns)] * 3, docs.schema)
    assert stage(spark, nulls, tiny).count() in (0, 1, 3)


def test_documents_without_an_id_are_judged_by_their_text(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    passage = spark.read.parquet(f"{tiny}/benchmark.parquet").filter("size(split(text, ' ')) > 12").first().text
    texts = [" ".join(f"{w}{i}" for i in range(60)) for w in ("first", "second")]
    rows = docs.limit(1).select("*").drop("doc_id", "text").crossJoin(spark.createDataFrame([(None, texts[0]), (None, texts[1]), (None, texts[1]), (4, texts[0]), (None, passage)], "doc_id long, text string")).select(*docs.columns)
    kept = corpus_pipeline.remove_near_duplicates(spark, rows, tiny)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(4, texts[0]), (0, texts[1]), (0, passage)])
    clean = corpus_pipeline.remove_contaminated(spark, rows, tiny)
    assert Counter(r.text for r in clean.collect()) == {texts[0]: 2, texts[1]: 2}
