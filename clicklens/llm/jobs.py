"""The operators as jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import divergence, katz, languages, mixing, near_duplicates, phrases, quality, sharding, substrings, url_filters
from clicklens.llm.storage import stored
from clicklens.sources.tables import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from every document."""
    plan = mixing.mix(stored(mixing.word_sizes(read_table(spark, folder, "documents")), "mix-sizes"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "finish")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return katz.score_texts(read_table(spark, folder, "documents").withColumn("held_out", held_out))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, and whether it is the one that stays."""
    found = near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_hash") == F.col("class_text"))
    return found.select("doc_id", "class_id", kept.alias("kept"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    features = quality.text_features(read_table(spark, folder, "documents"))
    out = quality.apply_quality_rules(features, read_table(spark, folder, "labels"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in eight shards of nearly equal bytes."""
    rows = sharding.with_size_and_hash(read_table(spark, folder, "documents"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = stored(rows.select("doc_id", "size", crc.alias("text_crc32"), "text_hash"), "shard-sizes")
    out = sharding.assign_shards(rows, 8)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page; letters are learnt from a sample of the labelled documents."""
    model = languages.fit_letters(read_table(spark, folder, "documents"))
    return languages.identify_pages(read_table(spark, folder, "pages"), model).select("page_id", "url", "language", "probability")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages that an earlier document has are removed."""
    return substrings.remove_repeats(read_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    found = phrases.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every web page may be used, by rules for hosts and paths and by words in host names."""
    rules = spark.createDataFrame(url_filters.RULES, "host string, path string, action string")
    return url_filters.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words each is known by."""
    return divergence.source_divergence(read_table(spark, folder, "documents").select("text", "lang", "source"))
