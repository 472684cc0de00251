"""Merkle trees over the rows of a table: one root vouches for every row.

Rows are hashed into leaves, the leaves of each group (say, a language) form a
tree, and the groups' roots form the tree above them. Whoever keeps the root can
check a single row from its siblings' digests alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainline.session import checkpoint_root

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33
_PATH = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """Hex SHA-256 of the columns' text, each led by its UTF-8 length and a colon; NULL is ``-``.

    The lengths keep ``ab, c`` apart from ``a, bc``.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that ``digest`` leads to along a ``path`` of siblings' digests."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """Hex SHA-256 of all siblings' digests of a path, lowest level first."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def merkle_proofs(rows: DataFrame, leaf: Column, group: str, order: str, carry: Sequence[str] = (),
                  fanout: int = 8) -> DataFrame:
    """Every row's ``leaf``, its group's ``subroot``, the ``root`` and the ``path`` of siblings between them.

    The rows of a ``group`` are its tree's leaves, ascending by ``order`` (NULL
    first, ties by leaf, so equal rows are interchangeable). Every ``fanout``
    consecutive nodes become one, the digest of their digests, until one is
    left. The groups' roots, ascending with NULL first, form the last tree in
    the same way. ``order`` and the ``carry`` columns are returned as they are;
    an empty table gives no rows.

    For each level, conditional aggregates spread the children of a parent into
    ``fanout`` columns; all of them together are hashed into the parent, and
    all but a child's own are its siblings. Only digests are shuffled, keyed by
    parent, so a group of any size is spread evenly. Levels are written to
    ``spark.checkpoint.dir``.
    """
    checkpoint_root(rows.sparkSession)
    items = F.struct(F.col(order).alias("key"), *carry)
    leaves = _numbered(rows.select(F.col(group).alias("tree"), F.col(order).alias("place"), leaf.alias("digest"),
                                   items.alias("item")))
    levels, tops = _climb(leaves, fanout)
    roots = _numbered(tops.select(F.lit(None).cast("int").alias("tree"), F.col("tree").alias("place"), "digest",
                                  F.struct("tree", "height").alias("item")))
    root_levels, root = _climb(roots, fanout)
    ends = root.select("tree", "height", F.array().cast(_PATH).alias("path"),
                       F.struct(F.lit("").alias("subroot"), F.col("digest").alias("root")).alias("above"))
    trees = _descend(roots, root_levels, ends, fanout).select(
        "item.*", "path", F.struct(F.col("digest").alias("subroot"), "above.root").alias("above")).checkpoint()
    return _descend(leaves, levels, trees, fanout).select(
        F.col("item.key").alias(order), *[f"item.{c}" for c in carry], F.col("digest").alias("leaf"), "above.*", "path")


def audit_rows(rows: DataFrame, columns: Sequence[str], received: Mapping[str, str], group: str, order: str,
               fanout: int = 8) -> DataFrame:
    """Check rows as received against the tree of the rows as published.

    ``received`` names, for some of ``columns``, the column with the value that
    arrived. Each received row is folded up with the published siblings; it is
    ``verified`` if that gives the published root.
    """
    arrived = row_digest([F.col(received.get(c, c)) for c in columns])
    proofs = merkle_proofs(rows.withColumn("arrived", arrived), row_digest([F.col(c) for c in columns]), group, order,
                           carry=["arrived"], fanout=fanout)
    folded = proofs.select(order, "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                           fold(F.col("arrived"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def _numbered(nodes: DataFrame) -> DataFrame:
    """Number the nodes of each tree from 0 (``pos``) and add their count ``n``; one global sort, no window over nodes."""
    row = F.monotonically_increasing_id()
    ordered = (nodes.orderBy(F.col("tree").asc_nulls_first(), F.col("place").asc_nulls_first(), "digest", row)
               .withColumn("row", row).withColumn("part", F.shiftright("row", _PART_SHIFT)).checkpoint())
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("held"))
            .select(F.col("tree").alias("of"), F.col("part").alias("in"), F.sum("held").over(tree).alias("n"),
                    (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    placed = ordered.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return placed.select("tree", (F.col("row") + F.col("shift")).alias("pos"), "n", "digest", "item").checkpoint()


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level, with their children in slots, and each tree's last node with its height."""
    levels: list[DataFrame] = []
    tops = None
    while True:
        top = nodes.where("n = 1").select("tree", "digest", F.lit(len(levels)).alias("height"))
        tops = top if tops is None else tops.unionByName(top)
        below = nodes.where("n > 1")
        carried = ["digest", "item"] if "item" in nodes.columns else ["digest"]
        slot = [F.any_value(F.when(F.col("pos") % fanout == s, F.struct(*carried)), True).alias(f"slot{s}")
                for s in range(fanout)]
        parents = below.groupBy("tree", F.floor(F.col("pos") / fanout).alias("pos"),
                                F.ceil(F.col("n") / fanout).alias("n")).agg(*slot)
        digests = [F.coalesce(F.col(f"slot{s}.digest"), F.lit("")) for s in range(fanout)]
        parents = parents.withColumn("digest", F.sha2(F.concat(*digests), 256)).checkpoint()
        if parents.isEmpty():
            return levels, tops
        levels.append(parents)
        nodes = parents.select("tree", "pos", "n", "digest")


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Give every leaf its path: the siblings in each parent, then what ``tops`` holds for its tree."""
    def ending(height: int) -> DataFrame:
        return tops.where(F.col("height") == height).select(
            F.col("tree").alias("of"), F.lit(0).cast("bigint").alias("at"), "path", "above")

    known = ending(len(levels))
    for height in range(len(levels) - 1, -1, -1):
        parents = levels[height].join(known, F.col("tree").eqNullSafe(F.col("of")) & (F.col("pos") == F.col("at")))
        digests = [F.coalesce(F.col(f"slot{s}.digest"), F.lit("")) for s in range(fanout)]
        children = F.array(*[F.when(F.col(f"slot{s}").isNotNull(), F.struct(
            (F.col("pos") * fanout + s).alias("at"), F.col(f"slot{s}").alias("node"),
            F.concat(F.lit(""), *digests[:s]).alias("before"), F.concat(F.lit(""), *digests[s + 1:]).alias("after")))
            for s in range(fanout)])
        found = (parents.select(F.col("tree").alias("of"), "path", "above", F.explode(F.array_compact(children)).alias("child"))
                 .withColumn("path", F.concat(F.array(F.struct("child.before", "child.after")), "path")))
        if height:
            known = found.select("of", "child.at", "path", "above").unionByName(ending(height))
    lone = (leaves.where("n = 1").join(ending(0), F.col("tree").eqNullSafe(F.col("of")))
            .select("item", "digest", "path", "above"))
    if not levels:
        return lone
    return found.select("child.node.item", "child.node.digest", "path", "above").unionByName(lone)
