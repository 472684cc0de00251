"""Connected groups in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.session import checkpoint_root


def connected_groups(links: DataFrame) -> DataFrame:
    """Map every linked ``node`` to the least node of its group, its ``root``; roots themselves are left out.

    ``links`` has ``a`` and ``b``, in any direction and repeated or not. In each
    round every node's links are moved to the least node it knows: first those
    to greater nodes, then all. Groups become stars in a number of rounds that
    grows with the logarithm of their longest path.

    The least neighbours are written before they are joined to the links, so
    both sides of that join are plain shuffles, and adaptive execution can split
    the links of a node that has very many. Tables go to ``spark.checkpoint.dir``.
    """
    checkpoint_root(links.sparkSession)
    pairs = _greater_first(links.select("a", "b")).checkpoint()
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least(both)
        pairs = _greater_first(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                               .unionByName(least.select("a", F.col("least").alias("b"))))
        pairs = pairs.checkpoint()
        least = _least(pairs)
        pairs = _greater_first(pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                               .unionByName(least.select("a", F.col("least").alias("b")))).checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def _least(pairs: DataFrame) -> DataFrame:
    """Every ``a`` with the least of itself and its neighbours."""
    return pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")).checkpoint()


def _greater_first(pairs: DataFrame) -> DataFrame:
    return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
