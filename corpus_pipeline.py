"""Turns a table of documents into the shards of a training corpus.

Poor text is left out first, then near copies and documents that hold benchmark items. What
remains is mixed to the target weights and packed into shards. Every stage is written before
the next one reads it, so a run that loses executors goes on from finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import decontaminate, mixing, ngram_join, quality, sharding
from staylens.llm.storage import settle
from staylens.sources.tables import read_table

# Part of the tokens that mixing keeps at least, even if a scarce domain then stays below its
# weight. No document is repeated, so a weight is reached only by leaving out others.
LEAST_MIXED = 0.75


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are unlike text labelled as good."""
    return quality.resample(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents of which a benchmark makes up too much."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents of domains, languages and sources that hold more than their target weight."""
    return mixing.mix_once(docs, LEAST_MIXED)


def pack_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard and its place in it."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", remove_benchmark_text),
    ("mix", mix_to_weights),
    ("shards", pack_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to what the one before it kept."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), "corpus")
    return docs
