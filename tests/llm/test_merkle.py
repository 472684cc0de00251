"""Merkle trees compared with a plain recursive version over made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rainline.llm import merkle

SCHEMA = "id bigint, text string, lang string, digest int, item string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def root_of(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def proof_of(nodes: list[str], at: int, fanout: int) -> list[str]:
    siblings = []
    while len(nodes) > 1:
        run = at // fanout * fanout
        siblings += nodes[run:at] + nodes[at + 1:run + fanout]
        nodes, at = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)], at // fanout
    return siblings


def made_up_rows() -> list[tuple]:
    rows = [(i, f"Text {i} é", "en", i, "x") for i in range(73)]
    rows += [(100 + i, None if i == 3 else "b" * i, None, None, None) for i in range(9)]
    return rows + [(200, "", "de", 1, ""), (201, "long " * 50_000, "ö", 1, ""), (None, "no id", "de", 1, "")]


@pytest.mark.parametrize("fanout", [3, 8])
def test_proofs_equal_a_plain_tree(spark, fanout):
    rows = made_up_rows()
    table = spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)
    received = table.withColumn("arrived", F.when(F.col("id") % 10 == 7, F.lower("text")).otherwise(F.col("text")))
    found = merkle.audit_rows(received, ["id", "text", "lang"], {"text": "arrived"}, "lang", "id", fanout).collect()
    assert len(found) == len(rows)

    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    leaves = {lang: [(r[0], sha(*map(field, r[:3]))) for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
                     if r[2] == lang] for lang in langs}
    subroots = [root_of([d for _, d in leaves[lang]], fanout) for lang in langs]
    root = root_of(subroots, fanout)
    want = {}
    for n, lang in enumerate(langs):
        for at, (key, leaf) in enumerate(leaves[lang]):
            proof = proof_of([d for _, d in leaves[lang]], at, fanout) + proof_of(subroots, n, fanout)
            want[key] = (leaf, subroots[n], root, sha(*proof))
    assert {r["id"]: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == want
    changed = {r[0] for r in rows if r[0] and r[0] % 10 == 7 and r[1] and r[1] != r[1].lower()}
    assert {r["id"] for r in found if not r.verified} == changed
    assert all((r.folded_root == root) == r.verified for r in found)


def test_repeated_lone_and_missing_rows(spark):
    twice = spark.createDataFrame([(1, "a", "en", 1, ""), (1, "a", "en", 1, "")], SCHEMA)
    digest = merkle.row_digest([F.col("text")])
    found = merkle.merkle_proofs(twice, digest, "lang", "id", carry=["digest", "item"]).collect()
    assert [r.root for r in found] == [sha(*[sha("1:a")] * 2)] * 2 and found[0].digest == 1
    lone = merkle.merkle_proofs(twice.limit(1), digest, "lang", "id").collect()
    assert [(r.root, r.path) for r in lone] == [(sha("1:a"), [])]
    assert merkle.merkle_proofs(twice.where("id > 1"), digest, "lang", "id").count() == 0
