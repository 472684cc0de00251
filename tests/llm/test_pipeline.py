"""The stages from documents to shards, on made-up documents with columns that clash by name with the stages' own."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from rainline.llm import decontaminate, mixing
from rainline.session import scratch_dir

SCHEMA = "doc_id bigint, text string, source string, n_words string, size string, copy string, failed_rules string, document string"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioumnrst") for _ in range(rng.randint(3, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item = prose(30)
    texts = [prose(rng.randint(60, 200)) for _ in range(40)]
    texts += [texts[0], texts[0], f"{prose(40)} {item} {prose(40)}", "too short", None, ""]
    folder = scratch_dir(spark, "test-corpus")
    rows = [(i, t, rng.choice(["a", "b"]), f"n{i}", f"s{i}", f"c{i}", f"f{i}", f"d{i}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {r[0]: r for r in rows}


def test_documents_stay_whole_from_stage_to_stage(spark, tables):
    folder, rows = tables
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        found = docs.collect()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert all(tuple(r) == rows[r.doc_id] for r in found)
        ids[name] = Counter(r.doc_id for r in found)
    assert set(ids["quality rules"]) == set(range(43))
    assert len({0, 40, 41} & set(ids["near duplicates"])) == 1 and len(ids["near duplicates"]) == 41
    assert set(ids["near duplicates"]) - set(ids["benchmark decontamination"]) == {42}
    assert set(ids["source mixing"]) <= set(ids["benchmark decontamination"])
    result = corpus_pipeline.run(spark, folder).collect()
    assert Counter(r.doc_id for r in result).keys() == ids["source mixing"].keys() and {r.shard for r in result} <= set(range(24))


def test_no_documents(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables[0]).count() == 0


def test_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 1)
    items = spark.createDataFrame([(n, " ".join(f"w{n}x{k}" for k in range(12))) for n in range(3)], "item_id bigint, text string")
    docs = items.withColumnRenamed("item_id", "doc_id").unionByName(spark.createDataFrame([(9, "clean " * 20)], "doc_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert [r.doc_id for r in decontaminate.drop_leaking(docs, items).collect()] == [9]


def test_rows_are_repeated_as_often_as_told(spark):
    mixed = spark.createDataFrame([(1, 0), (2, 1), (3, 3)], "doc_id bigint, repeats int")
    assert Counter(r.doc_id for r in mixing.repeat_rows(mixed, ["doc_id"]).collect()) == {2: 1, 3: 3}
