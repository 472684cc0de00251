"""Hard negatives compared with scoring every pair; vectors are made up here."""

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from rainline.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, rank string"


def scored(a: list[float], b: list[float]) -> int:
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))


def every_pair(rows: list[tuple]) -> set[tuple]:
    known = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    found = set()
    for a in {r[0]: r for r in known if r[0] % 10 == 0}.values():
        ranked = sorted((-scored(a[1], r[1]), r[0], r[2]) for r in known)
        others = [(-s, i) for s, i, label in ranked if label != a[2]]
        for s, i, _ in [r for r in ranked if r[2] == a[2] and r[1] != a[0]][:5]:
            fits = [n for n in others if 30 * -s <= 100 * n[0] <= 90 * -s]
            found |= {(a[0], i, k + 1, n[1], -s, n[0]) for k, n in enumerate(fits[:10])}
    return found


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_results_equal_every_pair(spark, monkeypatch, spread):
    # Small steps, so that walks end early where the clusters are tight.
    monkeypatch.setattr(hard_negatives, "STEP_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    vector = lambda: [x + rng.gauss(0, spread) for x in rng.choice(centres)]
    rows = [(i, vector(), rng.randrange(3), "", "") for i in range(400)]
    rows += [(400 + i, rows[7][1], i % 3, "", "") for i in range(60)]  # ties
    rows += [(500, [0.0] * 6, 1, "", ""), (510, None, 1, "", ""), (520, rows[3][1], None, "", ""), (530, [1.0, None], 1, "", ""),
             (540, [1.0, float("nan")], 1, "", ""), (550, [float("inf")], 1, "", ""), (560, [2.0], 1, "", "")]
    rows = [(i, v and [as_float(x) for x in v], *rest) for i, v, *rest in rows]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == every_pair(rows) and len(found) == len(every_pair(rows))


def as_float(x):
    """The value as a 4-byte float holds it."""
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


def test_repeated_anchors_and_no_rows(spark):
    rows = [(0, [1.0, 0.0], 1, "", ""), (0, [1.0, 0.0], 1, "", ""), (1, [1.0, 0.0], 1, "", ""), (2, [0.5, 0.0], 2, "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
