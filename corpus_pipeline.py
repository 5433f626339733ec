"""From raw documents to the shards of a training corpus, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.llm.languages import keep_identified
from clicklens.llm.mixing import mixed_documents
from clicklens.llm.near_duplicates import drop_near_duplicates
from clicklens.llm.phrases import drop_contaminated
from clicklens.llm.sharding import sharded_documents
from clicklens.llm.storage import stored
from clicklens.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found; documents without one go."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its ``shard`` and ``slot``."""
    return sharded_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each is written and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
