"""Mixing sources to target weights under a cap on repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainline.operators.joins import checked_broadcast
from rainline.session import checkpoint_root

#: Seeded hash buckets in which a source's documents are drawn for a partial
#: repetition. The words taken miss the target by half a bucket at most.
BUCKETS = 4096


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Give each row of ``totals`` (``source``, ``source_size``) its ``target``.

    All targets together are ``share`` times all sizes, in proportion to the
    weights, which repeat over the sources in code-point order, NULL last. A
    target stops at ``max_epochs`` times its source's size and its excess goes
    to the others by weight until none is above. That fixed point is
    ``min(cap, level * weight)``; with the sources sorted by cap over weight,
    the level is the largest of the levels left after capping the first k.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                     ((F.row_number().over(ranked) - 1) % len(weights) + 1).cast("int"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    from_here = by_cap.rowsBetween(0, Window.unboundedFollowing)
    capped = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(capped), F.lit(0.0))
    return (totals.withColumn("weight", w).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("level", left / F.sum("weight").over(from_here))
            .withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float], share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 0, source: str = "source", key: str = "doc_id") -> DataFrame:
    """How often the mix repeats each document: ``size``, ``source_size``, ``target``, ``repeats``.

    A source with target t and size s repeats every document floor(t / s)
    times, and once more those in the first of its seeded hash buckets, as many
    as bring the source nearest to its target. The hash covers key, text and
    seed, so reruns agree and repeated rows share their fate. Input columns of
    the added names are replaced. NULL is a source of its own; a NULL text has
    size 0; sources without words have target 0; no rows give no rows.
    """
    checkpoint_root(docs.sparkSession)
    hashed = [F.col(c) for c in (key, "text") if c in docs.columns]
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), size.cast("bigint").alias("size"),
                       F.pmod(F.xxhash64(F.lit(seed), *hashed), F.lit(BUCKETS)).alias("bucket"))
    # A row for each source and bucket: combined in each task, however large a source is.
    drawn = rows.groupBy("source", "bucket").agg(F.sum("size").alias("size")).checkpoint()
    targets = source_targets(drawn.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    running = Window.partitionBy("of").orderBy("bucket")
    plan = (drawn.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumns({"whole": whole, "middle": F.sum("size").over(running) - F.col("size") / 2})
            .groupBy("of", "source_size", "target", "whole")
            .agg(F.max(F.when(F.col("middle") < F.col("target") - F.col("whole") * F.col("source_size"),
                              F.col("bucket"))).alias("last_bucket"))
            .checkpoint())
    plan, _ = checked_broadcast(plan)
    more = F.coalesce(F.col("bucket") <= F.col("last_bucket"), F.lit(False)).cast("int")
    kept = [F.col(f"doc.{c}") for c in docs.columns if c not in ("size", "source_size", "target", "repeats")]
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select(*kept, "size", "source_size", "target", (F.col("whole") + more).cast("int").alias("repeats")))


def repeat_rows(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix itself: each row as many times as ``repeats`` says."""
    return (mixed.where("repeats > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select(*columns))
