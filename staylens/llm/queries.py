"""The jobs of this package over a tables folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import (decontaminate, html_text, mixing, neighbours, ngram_join, quality, ranked_search, secret_scan,
                          sharding, token_links, toxicity, warc)
from staylens.sources.tables import read_table


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents selected for the target mix of domains, languages and sources, a row per epoch."""
    return mixing.mixture(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as their web archives give them back, copies as revisits."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in 40 shards of near equal bytes, tokens and rows."""
    return sharding.shard_report(read_table(spark, tables_dir, "documents"))


def weighed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The importance weight of every document and whether it is kept as good text."""
    return quality.weigh_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def scored_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, by a model trained on three quarters of the labels."""
    return toxicity.score_documents(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "labels"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, by sets of four-word shingles that are 85 % alike."""
    return ngram_join.near_copies(read_table(spark, tables_dir, "documents"), n=4, percent=85)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark items, word for word."""
    return decontaminate.benchmark_overlap(read_table(spark, tables_dir, "documents"),
                                           read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document, by known forms and by strings near sensitive words that look like no name."""
    return secret_scan.secret_report(read_table(spark, tables_dir, "documents"))


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item by the terms they share."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are in all."""
    return token_links.align_documents(read_table(spark, tables_dir, "documents"), token_links.read_tokenizers())
