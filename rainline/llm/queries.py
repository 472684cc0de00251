"""The operators of this package applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.llm import (decontaminate, line_quality, mixing, personal_data, quality_rules, repeats, shards, simhash,
                          token_files)
from rainline.llm.words import word_count
from rainline.session import scratch_dir
from rainline.sources.tables import read_table

#: Shards of a training set.
SHARDS = 24
#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (3, 1, 2)


def byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document in one of 24 contiguous shards of near equal byte size."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (shards.text_bytes(F.col("text")) + 8).alias("bytes"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shards.shard_by_bytes(docs, SHARDS, F.col("bytes")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict."""
    ledger = quality_rules.rule_ledger(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes().alias("kept"),
                         "failed_rules")


def quality_rule_ablations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each rule of each policy rejects, alone and with others."""
    return quality_rules.rule_ablations(quality_rules.rule_ledger(read_table(spark, sf_dir, "documents").select("text")))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, word_count(F.col("text")), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the shingles they share."""
    return decontaminate.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def token_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token sequences and report each document as read back from the files.

    ``tokenizer_dir`` (by default the folder in TOKENIZER_DIR) is read here only; tasks get the vocabulary sent.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    folder = scratch_dir(spark, "token-files")
    written = token_files.write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer)
    return token_files.read_documents(written, folder).withColumnRenamed("key", "doc_id")


def line_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by its lines; a fifth of the ids never teaches the scorer."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = read_table(spark, sf_dir, "documents")
    field = line_quality.fit_lines(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return line_quality.score_documents(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_lines")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and place the personal data of every document."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.regexp_count("base", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are removed."""
    found = repeats.remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
