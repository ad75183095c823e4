"""Preparing a training corpus: from raw documents to shuffled shards.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet and read back before the next one starts, so that a lost
executor never sends the job back further than one stage. Run it with
``run(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relkit.llm import decontamination, mixing, quality, sharding, simhash
from relkit.sources.store import new_run_dir, write_table
from relkit.sources.tables import read_shared


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_bits=3)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the benchmark's passages in their texts."""
    return decontamination.remove_passages(docs, read_shared(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as its source's share of the mix asks for."""
    return mixing.mix_sources(docs)


def shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix dealt out to shards in random order, with ``shard`` and ``slot``."""
    return sharding.write_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the sharded corpus."""
    folder = new_run_dir(spark, "corpus")
    docs = read_shared(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
