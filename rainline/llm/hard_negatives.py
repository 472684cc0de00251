"""Hard negatives: rows of another label that score close below an anchor's positives.

Anchors are clustered, and each cluster shares one list of candidates, sorted by
the highest score that any of its members could have with them: a member lies at
most the cluster's radius from the centre, so the angle between member and
candidate is at least the candidate's angle to the centre less that radius.
Every member walks the list until nothing further down can enter its results.
The clusters only save work; the results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainline.session import checkpoint_root

#: Anchors that one task holds; candidates pass them by.
ANCHOR_ROWS = 32_768
#: Candidates in one sorted list, and those scored at once on the way down.
LIST_ROWS, STEP_ROWS = 65_536, 2048
#: Rounds of k-means that shape the clusters of a task's anchors.
ROUNDS = 4

_SCHEMA = "anchor_id bigint, slot int, id bigint, score bigint"


def mine_hard_negatives(items: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: float = 256.0, positives: int = 5, negatives: int = 10,
                        band: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives the highest-scoring rows of other labels within the band.

    Components are multiplied by ``scale`` and rounded down, so that scores are
    whole inner products (exact below 2**53). An anchor's positives are its
    ``positives`` best other rows of the same label; negatives must score
    between ``band`` per cent of the positive. Ties go to the smaller ``key``.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; anchors without positives or negatives give no rows, nor
    does an empty table.

    Rows with a NULL label or vector, or with a NULL or non-finite component,
    take no part. Shorter vectors count as ending in zeros. Rows repeated under
    one key count each as candidates but are one anchor, and rows with the
    anchor's own key are never its positives.

    Anchors are held in blocks of ``ANCHOR_ROWS``; each block meets all rows,
    dealt over tasks by key, and returns its best few from every task.
    """
    checkpoint_root(items.sparkSession)
    finite = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    units = F.transform(F.col(vector), lambda x: x.cast("double") * scale)
    rows = (items.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & finite & F.col(key).isNotNull())
            .select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                    units.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    # A repeated anchor is one anchor: its least row.
    anchors = (rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("least"))
               .select("id", "least.*"))
    best = lambda found, *of: found.withColumn("rank", F.row_number().over(
        Window.partitionBy(*of).orderBy(F.col("score").desc(), "id")))

    same = anchors.select("*", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    positive = best(_walk(same, rows, positives, True), "anchor_id").where(F.col("rank") <= positives).select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")).checkpoint()
    # A score n fits if band[0] * p <= 100 * n <= band[1] * p, p being the positive's score.
    bands = positive.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        "slot", "positive_score"))).alias("found")).select("anchor_id", F.transform(
            "found", lambda p: p["positive_score"].cast("double")).alias("scores"))
    low = F.transform("scores", lambda s: F.ceil(s * band[0] / 100).cast("double"))
    high = F.transform("scores", lambda s: F.floor(s * band[1] / 100).cast("double"))
    other = anchors.join(bands, F.col("id") == F.col("anchor_id")).select(*anchors.columns, low.alias("low"), high.alias("high"))
    negative = best(_walk(other, rows, negatives, False), "anchor_id", "slot").where(F.col("rank") <= negatives)
    return (negative.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
            .join(positive, ["anchor_id", "slot"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _walk(anchors: DataFrame, rows: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` best rows for each anchor and slot (a range of scores), from every task that saw a part of the rows."""
    spark = rows.sparkSession
    blocks = anchors.count() // ANCHOR_ROWS + 1
    parts = -(-4 * spark.sparkContext.defaultParallelism // blocks)
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    held = (anchors.withColumns({"block": deal(blocks), "part": every(parts)})
            .select((F.col("block") * parts + F.col("part")).alias("cell"), F.lit(0).alias("kind"), *anchors.columns))
    passing = (rows.withColumns({"block": every(blocks), "part": deal(parts)})
               .select((F.col("block") * parts + F.col("part")).alias("cell"), F.lit(1).alias("kind"), "id", "label", "vector"))
    dealt = (held.unionByName(passing, allowMissingColumns=True).repartition(blocks * parts, "cell")
             .sortWithinPartitions("cell", "kind"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, others in _cells(batches):
            found = _Anchors(own, keep, same_label)
            for candidates in others:
                found.meet(candidates)
            yield from found.results()

    return dealt.mapInArrow(run, _SCHEMA)


def _cells(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Iterator[pa.Table]]]:
    """The anchors of each cell and its candidates in lists; cells without anchors are passed over."""
    def runs() -> Iterator[tuple[int, int, pa.RecordBatch]]:
        for batch in batches:
            cell, kind = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "kind"))
            starts = np.flatnonzero(np.diff(cell * 2 + kind, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(cell)]):
                yield int(cell[start]), int(kind[start]), batch.slice(start, end - start)

    waiting, stream = [], runs()
    waiting += [next(stream, None)]

    def take(cell: int, kind: int, limit: float) -> pa.Table | None:
        taken, n = [], 0
        while waiting[0] and waiting[0][:2] == (cell, kind) and n < limit:
            taken.append(waiting[0][2])
            n += taken[-1].num_rows
            waiting[0] = next(stream, None)
        return pa.Table.from_batches(taken) if taken else None

    while waiting[0]:
        cell = waiting[0][0]
        own = take(cell, 0, float("inf"))
        others = iter(lambda: take(cell, 1, LIST_ROWS), None)
        if own:
            yield own, others
        for _ in others:
            pass


def _vectors(rows: pa.Table) -> np.ndarray:
    """Whole-number vectors as rows of a matrix, ending in zeros where shorter than the longest."""
    column = rows.column("vector").combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False))
    return matrix


class _Anchors:
    """The anchors of a task in clusters, with the best rows found so far for each slot."""

    def __init__(self, rows: pa.Table, keep: int, same_label: bool):
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        self.vectors, self.keep, self.same_label = _vectors(rows), keep, same_label
        low, high = (rows.column(c).to_pylist() for c in ("low", "high"))
        slots = max(map(len, low))
        self.low, self.high = np.full((2, len(low), slots), [[[np.inf]], [[-np.inf]]])
        for i, (a, b) in enumerate(zip(low, high)):
            self.low[i, :len(a)], self.high[i, :len(b)] = a, b
        self.low[self.low > self.high] = np.inf
        self.scores = np.full((len(low), slots, keep), -np.inf)
        self.found = np.full((len(low), slots, keep), np.iinfo(np.int64).max)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.clusters = self._clusters()

    def _clusters(self) -> list[tuple[np.ndarray, np.ndarray, float]]:
        """Members, centre and radius (the greatest angle to the centre) of each cluster."""
        unit = self.vectors / np.maximum(self.norms, 1e-300)[:, None]
        centres = unit[np.linspace(0, len(unit) - 1, int(len(unit) ** 0.5)).astype(int)]
        for _ in range(ROUNDS):
            nearest = np.argmax(unit @ centres.T, axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, unit)
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-300)[:, None]
        nearest = np.argmax(unit @ centres.T, axis=1)
        members = [np.flatnonzero((nearest == c) & (self.norms > 0)) for c in range(len(centres))]
        clusters = [(m, centres[c], np.arccos(np.clip(unit[m] @ centres[c], -1, 1)).max())
                    for c, m in enumerate(members) if len(m)]
        # Without a direction any angle is possible.
        still = np.flatnonzero(self.norms == 0)
        return clusters + ([(still, centres[0], np.pi)] if len(still) else [])

    def meet(self, rows: pa.Table) -> None:
        ids, labels, vectors = rows.column("id").to_numpy(), rows.column("label").to_numpy(), _vectors(rows)
        width = max(vectors.shape[1], self.vectors.shape[1])
        vectors, own = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, self.vectors))
        norms = np.linalg.norm(vectors, axis=1)
        # Single precision holds whole numbers below 2**24, and no partial sum exceeds the product of the lengths.
        kind = np.float32 if norms.max(initial=0) * self.norms.max(initial=0) < 1 << 24 else np.float64
        vectors, own = vectors.astype(kind), own.astype(kind)
        for members, centre, radius in self.clusters:
            cosine = vectors @ np.pad(centre, (0, width - len(centre))).astype(kind) / np.maximum(norms, 1e-300)
            angle = np.arccos(np.clip(cosine, -1, 1)) - radius - 1e-3  # room for rounding
            most = norms * np.cos(np.clip(angle, 0, np.pi))
            walk = np.argsort(-most)
            for start in range(0, len(walk), STEP_ROWS):
                step = walk[start:start + STEP_ROWS]
                # Those go on whose bound still reaches the least score that would enter a slot.
                needed = np.maximum(self.low[members], self.scores[members, :, -1]).min(axis=1)
                going = members[self.norms[members] * most[step[0]] + 1 >= needed]
                if not len(going):
                    break
                self._enter(going, own[going] @ vectors[step].T, ids[step], labels[step])

    def _enter(self, members: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Put the scores of some candidates into the slots of some anchors."""
        fits = (self.labels[members, None] == labels) == self.same_label
        if self.same_label:
            fits &= self.ids[members, None] != ids
        for slot in range(self.low.shape[1]):
            least = np.maximum(self.low[members, slot], self.scores[members, slot, -1])
            hit = fits & (scores >= least[:, None]) & (scores <= self.high[members, slot, None])
            if np.count_nonzero(hit) > 4 * self.keep * len(members) and len(ids) > self.keep:
                hit &= scores >= np.partition(np.where(hit, scores, -np.inf), -self.keep, axis=1)[:, -self.keep, None]
            anchor, candidate = np.nonzero(hit)
            if not len(anchor):
                continue
            changed, anchor = np.unique(anchor, return_inverse=True)
            held = members[changed]
            at = np.append(anchor, np.repeat(np.arange(len(held)), self.keep))
            value = np.append(scores[hit].astype(np.float64), self.scores[held, slot])
            name = np.append(ids[candidate], self.found[held, slot])
            order = np.lexsort((name, -value, at))
            place = np.arange(len(at)) - np.searchsorted(at[order], at[order])
            order, place = order[place < self.keep], place[place < self.keep]
            self.scores[held[at[order]], slot, place] = value[order]
            self.found[held[at[order]], slot, place] = name[order]

    def results(self) -> Iterator[pa.RecordBatch]:
        anchor, slot, place = np.nonzero(self.scores > -np.inf)
        for i in range(0, len(anchor), LIST_ROWS):
            a, s, p = anchor[i:i + LIST_ROWS], slot[i:i + LIST_ROWS], place[i:i + LIST_ROWS]
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.ids[a]), pa.array(s.astype(np.int32)), pa.array(self.found[a, s, p]),
                 pa.array(self.scores[a, s, p].astype(np.int64))], names=["anchor_id", "slot", "id", "score"])
