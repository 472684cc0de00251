"""Fingerprints against the exact generalised Jaccard similarity of shingle counts; texts are made up here."""

import random
from collections import Counter

from pyspark.sql import functions as F

from rainline.llm import fingerprints


def shingles(text: str | None) -> Counter:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def exact(a: str | None, b: str | None) -> float:
    every = sum((shingles(a) | shingles(b)).values())
    return sum((shingles(a) & shingles(b)).values()) / every if every else 1.0


def test_agreement_estimates_the_exact_likeness(spark):
    rng = random.Random(1)
    few, many = ["a", "b"], [f"Wé{i}" for i in range(50)]
    pairs = []
    for _ in range(400):
        words = [rng.choice(rng.choice([few, many])) for _ in range(rng.randint(1, 250))]
        other = words[:rng.randint(0, len(words))] * rng.choice([1, 1, 2]) + [rng.choice(many) for _ in range(rng.randint(0, 90))]
        pairs.append((" ".join(words), "\n ".join(other)))
    pairs += [(None, ""), (" \t", None), ("Same Words", "same\nwords"), ("one", "two"), ("x " * 100_000, "x " * 50_000)]
    table = spark.createDataFrame([(i, a, b, "") for i, (a, b) in enumerate(pairs)], "id int, a string, b string, fingerprint string")
    marked = table.select("id", fingerprints.fingerprint("a").alias("x"), fingerprints.fingerprint("b").alias("y"))
    found = {r.id: r.near for r in marked.select("id", fingerprints.likeness("x", "y").alias("near")).collect()}
    errors = [found[i] - exact(a, b) for i, (a, b) in enumerate(pairs)]
    assert abs(sum(errors) / len(errors)) < 0.01 and max(map(abs, errors)) < 0.2
    assert [found[400 + i] for i in range(4)] == [1.0, 1.0, 1.0, 0.0]
    assert marked.limit(0).count() == 0
    assert marked.select(fingerprints.likeness("x", F.lit(None).cast("string"))).first()[0] is None
