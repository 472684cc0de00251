"""Turning a table of documents into shards of a training set.

Each stage takes the documents that the one before it kept and returns the same
columns; the last adds the shard. :func:`run` writes every stage's result as
Parquet below ``spark.checkpoint.dir`` and reads it back for the next, so a
lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.llm import decontaminate, mixing, quality_rules, shards, simhash
from rainline.llm.queries import SHARDS, SOURCE_WEIGHTS
from rainline.llm.words import word_count
from rainline.session import scratch_dir
from rainline.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the current policy."""
    ledger = quality_rules.rule_ledger(docs.select(F.struct("*").alias("document"), "text"))
    return ledger.where(quality_rules.passes()).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share of words."""
    packed = docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")
    return mixing.repeat_rows(mixing.mix_sources(packed, word_count(F.col("text")), SOURCE_WEIGHTS), ["document.*"])


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a shard; all shards have near equal bytes."""
    return shards.shard_by_bytes(docs, SHARDS, shards.text_bytes(F.col("text")) + 8)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_targets),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
