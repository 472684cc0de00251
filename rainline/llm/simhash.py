"""SimHash near-duplicates: equal classes of 64-bit fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm.batches import slices, utf8_bytes
from rainline.operators.components import connected_groups
from rainline.session import checkpoint_root, scratch_dir

BITS = 64
#: Members of a block-key bucket that one task compares at once; larger buckets are dealt out in pieces.
PIECE = 32_768
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if more than half of the shingles' XXH64 hashes (seed 42) set it.

    Words are runs without ASCII white space, A-Z lower-cased. Fewer words than
    a shingle make one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e - 1], 42) for s, e in zip(starts, ends[size - 1:])), np.uint64,
                         len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    schema = docs.select(F.col(key), F.lit(0).cast("bigint").alias("fingerprint")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(t, shingle_words) for t in utf8_bytes(batch.column("text")).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], names=[key, "fingerprint"])

    return docs.select(F.col(key), F.col(text).cast("binary").alias("text")).mapInArrow(run, schema)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Plane b holds bit b of every value, 64 values to a word: shape (64, words)."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")).view(np.uint64)


def near_pairs(values: np.ndarray, first: np.ndarray, end: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of at most ``radius`` differing bits, with first[i] <= j < end[i].

    A value is compared with blocks of 64 others at a time. The counters of the
    block's 64 distances are themselves bit planes: each plane of differing bits
    is added with carries, from a start that overflows at ``radius + 1``. Blocks
    in which every distance has overflowed are abandoned.
    """
    planes = bit_planes(values)
    depth = (radius + 1).bit_length()
    start = (1 << depth) - 1 - radius
    word_from, word_to = first >> 6, np.maximum((end + 63) >> 6, first >> 6)
    blocks = np.where(end > first, word_to - word_from, 0)
    upto = np.cumsum(blocks)
    total, step = int(upto[-1]) if len(upto) else 0, 1 << 17
    for at in range(0, total, step):
        n = np.arange(at, min(at + step, total))
        i = np.searchsorted(upto, n, side="right")
        w = word_from[i] + n - (upto[i] - blocks[i])
        low, high = np.maximum(first[i] - w * 64, 0), np.minimum(end[i] - w * 64, 64)
        inside = (_ALL << low.astype(np.uint64)) & (_ALL >> (64 - high).astype(np.uint64))
        over = ~inside
        counters = [np.full(len(n), _ALL if start >> b & 1 else np.uint64(0)) for b in range(depth)]
        own = values[i]
        for b in range(BITS):
            carry = planes[b][w] ^ (np.uint64(0) - (own >> np.uint64(b) & np.uint64(1)))
            for c in range(depth):
                counters[c], carry = counters[c] ^ carry, counters[c] & carry
            over |= carry
            if b % 8 == 7:
                alive = over != _ALL
                if not alive.any():
                    break
                if not alive.all():
                    i, w, own, over = i[alive], w[alive], own[alive], over[alive]
                    counters = [c[alive] for c in counters]
        else:
            hits = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, bit = np.nonzero(hits)
            yield i[row], w[row] * 64 + bit


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the classes of a[k] and b[k]; a class is labelled by its smallest member."""
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(label, up := label[label]):
            label = up
    return label


def _bucket_links(values: np.ndarray, bucket_start: np.ndarray, side: np.ndarray, crossed: np.ndarray,
                  radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near values of each bucket, at most one for each value.

    Rows are sorted by bucket and side. A crossed bucket holds two pieces of a
    larger one: only pairs over the two sides are compared.
    """
    n = len(values)
    rows = np.arange(n)
    starts = np.flatnonzero(bucket_start)
    end = np.append(starts[1:], n)[np.cumsum(bucket_start) - 1]
    turn = np.flatnonzero(np.append(bucket_start[1:], True) | np.append(side[1:] != side[:-1], True))
    first = np.where(crossed, turn[np.searchsorted(turn, rows)] + 1, rows + 1)
    first = np.where(crossed & (side == 1), end, first)
    label = rows.copy()
    for a, b in near_pairs(values, np.minimum(first, end), end, radius):
        label = unite(label, a, b)
    linked = np.flatnonzero(label != rows)
    return values[linked], values[label[linked]]


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values at most ``radius`` bits apart.

    The bits are cut into ``radius + 2`` blocks. Two values that close agree in
    at least two of them, so they meet under one of the pairs of blocks. A
    bucket above ``PIECE`` values is dealt out as pairs of pieces, which
    together hold all its pairs.
    """
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    masks = [sum(((1 << (cuts[k + 1] - cuts[k])) - 1) << cuts[k] for k in pair)
             for pair in combinations(range(radius + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = values.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("blocks", "value"))
    large = (keys.groupBy("blocks", "value").agg(F.count("*").alias("n")).where(F.col("n") > PIECE)
             .select("blocks", "value", F.ceil(F.col("n") / PIECE).cast("int").alias("pieces")))
    pieces = F.coalesce("pieces", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), pieces).cast("int")
    dealt = (keys.join(large, ["blocks", "value"], "left")
             .select("blocks", "value", "fingerprint", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), pieces - 1)).alias("other"))
             .select("blocks", "value", "fingerprint", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"),
                     (F.col("own") > F.col("other")).cast("int").alias("side")))
    bucket = ["blocks", "value", "p", "q"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches):
            key = rows[:4]
            change = np.append(True, np.any(key[:, 1:] != key[:, :-1], axis=0))
            alone = change & np.append(change[1:], True)
            a, b = _bucket_links(rows[5][~alone].view(np.uint64), change[~alone], rows[4][~alone],
                                 (key[2] != key[3])[~alone], radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return (dealt.repartition(*bucket).sortWithinPartitions(*bucket, "side")
            .select(*[F.col(c).cast("bigint") for c in (*bucket, "side", "fingerprint")])
            .mapInArrow(run, "a bigint, b bigint"))


def _whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Columns of the sorted rows as one array, cut only between buckets."""
    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) if batch.num_rows else None
        if rows is None:
            continue
        last = np.flatnonzero(np.any(rows[:4] != rows[:4, -1:], axis=0))
        cut = int(last[-1]) + 1 if len(last) else 0
        if held and (cut or np.any(held[-1][:4, -1] != rows[:4, 0])):
            held.append(rows[:, :cut])
            yield np.concatenate(held, axis=1)
            held, rows = [], rows[:, cut:]
        elif cut:
            yield rows[:, :cut]
            rows = rows[:, cut:]
        held.append(rows)
    if held:
        yield np.concatenate(held, axis=1)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    radius: int = 4) -> DataFrame:
    """Every row's ``key``, ``fingerprint`` (signed long) and ``component_id``.

    Texts are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest key reachable over links, the row's own
    included. NULL and empty texts have fingerprint 0 and are linked like any
    other. Repeated rows stay repeated. NULL keys are never the smallest, so a
    component of NULL keys has a NULL id. No rows give no rows.

    Copies collapse into one fingerprint before any comparison.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, key, text, shingle_words).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_groups(near_links(values, radius))
    nodes = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    grouped = values.join(nodes, F.col("fingerprint") == F.col("node"), "left")
    lowest = grouped.where("root is not null").groupBy("root").agg(F.min("first").alias("lowest"))
    classes = (grouped.join(lowest, "root", "left")
               .select(F.col("fingerprint").alias("of"), F.coalesce("lowest", "first").alias("component_id")))
    return marked.join(classes, F.col("fingerprint") == F.col("of")).select(key, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, text: str = "text", shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """All columns of one row of each component of :func:`near_duplicates`.

    The rows get a number, in a table below ``spark.checkpoint.dir``, and the
    lowest number stays, so this holds for repeated and NULL ids too.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "numbered-documents")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select("row", F.col(f"doc.{text}").alias("text")), "row", "text", shingle_words, radius)
    copies = groups.where("row != component_id").select("row")
    return rows.join(copies, "row", "left_anti").select("doc.*")
