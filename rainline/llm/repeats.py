"""Removing passages that an earlier document already holds, byte by byte."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm.batches import slices, utf8_bytes
from rainline.llm.bwt import Transform, repeated_prefixes, transform
from rainline.llm.shingles import mix

#: Bytes of the anchor in each window. Windows that are equal choose equal anchors.
ANCHOR = 24
#: Size of the tables of anchors that occur in several documents. They go to all tasks, so their size is fixed.
#: Fuller tables let more anchors pass that occur once; what is removed stays the same.
TABLE_BITS = 28
_RANGES = 256
#: Bytes of pieces merged at once, few enough for a processor's cache, and parts they are merged from.
MERGED_BYTES, PARTS = 1 << 20, 2
#: Windows whose anchors are looked for at once, few enough for a processor's cache.
SECTION = 1 << 16
#: Slices of documents whose pieces are packed together.
SLICES_SENT = 4
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(0xFFFFFF)


def pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """:func:`_pieces`, for any amount of data: windows are handled in sections, which may cut a piece in two."""
    found = []
    for at in range(0, max(1, len(data)), SECTION):
        part = data[at:at + SECTION + length - 1]
        near = offsets[np.searchsorted(offsets, at, side="right") - 1:np.searchsorted(offsets, at + len(part)) + 1]
        anchor, first, count, text = _pieces(part, np.clip(near - at, 0, len(part)), length)
        found.append((anchor, first + at, count, text))
    anchor, first, count, text = (np.concatenate(column) for column in zip(*found))
    return anchor, first, count, np.searchsorted(offsets, first, side="right") - 1, text


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts into pieces such that every window of ``length`` bytes lies in just one.

    A window's anchor is its run of ``ANCHOR`` bytes with the smallest hash, the
    first of several; windows next to each other with the same anchor make one
    piece. Returns each piece's anchor hash, first byte, number of windows and
    a hash of its text. Chosen anchors have small hashes, so these are hashed
    again to spread evenly.
    """
    n, width = len(data) - length + 1, length - ANCHOR + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = mix(_run_hashes(data, ANCHOR) + np.uint64(1))
    # The smallest hash in each window, by doubling; its lower bits hold the place, so ties fall to the first.
    low = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    anchor = (np.minimum(low[:n], low[width - span:width - span + n]) & _PLACE).astype(np.int64)
    # Windows that start less than their length before the end of a text would cross it.
    crossing = np.zeros(len(data) + 1, np.int32)
    np.add.at(crossing, np.maximum(offsets - length + 1, 0), 1)
    np.add.at(crossing, offsets, -1)
    inside = np.cumsum(crossing[:n]) == 0
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | ~inside[:-1]) & inside)
    count = np.add.reduceat(inside.astype(np.int64), first) if len(first) else first
    # A piece has at most 2 * length - ANCHOR bytes; runs of ANCHOR bytes side by side cover it.
    text, last = count.astype(np.uint64), count + length - 1 - ANCHOR
    for k in range(0, 2 * length - ANCHOR, ANCHOR):
        text = mix(text * _BASE + grams[first + np.minimum(k, last)])
    return mix(grams[anchor[first]]), first, count, text


def _run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of every run of ``size`` bytes, put together from runs of 1, 2, 4 and more bytes."""
    part, span, power = data.astype(np.uint64), 1, int(_BASE)
    whole, done = np.zeros(len(data) + 1, np.uint64), 0
    while span <= size:
        if size & span:
            n = len(data) - done - span + 1
            whole, done = whole[:n] * np.uint64(power) + part[done:done + n], done + span
        part = part[:-span] * np.uint64(power) + part[span:]
        span, power = 2 * span, power * power % (1 << 64)
    return whole


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    texts = utf8_bytes(batch.column("text")).to_pylist()
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), texts


def anchor_tables(texts: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bits for every range of anchor hashes: whether two documents share an anchor, and whether its pieces differ.

    Also returns, in order, the upper 32 bits of the hashes of crowded anchors:
    those with more pieces than ``MERGED_BYTES`` can hold.

    For each piece the tasks send 24 bits of its anchor's hash and 40 bits of
    its text's, sorted and dealt out by the 8 bits above. Most repeats within a document are left
    out; the others only let more anchors pass.
    """
    most = MERGED_BYTES // (2 * length - ANCHOR)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets, _ = _joined(batch)
            hashes, _, _, owner, text = pieces(data, offsets, length)
            words = ((hashes >> np.uint64(32)) << np.uint64(40)) | (text >> np.uint64(24))
            ranges = (hashes >> np.uint64(56)).astype(np.uint8)
            order = np.argsort(words)
            order = order[np.argsort(ranges[order], kind="stable")]
            words, owner, ranges = words[order], owner[order], ranges[order]
            again = np.append(False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]) & (ranges[1:] == ranges[:-1]))
            words, ranges = words[~again], ranges[~again]
            cuts = np.searchsorted(ranges, np.arange(_RANGES + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(_RANGES), pa.int32()),
                 pa.array([words[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["range", "words"])

    def judge(r: int, raw: list[bytes]) -> pa.RecordBatch:
        words = np.sort(np.frombuffer(b"".join(raw), np.uint64))
        anchor = words >> np.uint64(40)
        change = anchor[1:] != anchor[:-1]
        first = np.flatnonzero(np.append(len(words) > 0, change)[:len(words)])
        last = np.flatnonzero(np.append(change, len(words) > 0)[:len(words)])
        bits = np.zeros((2, (1 << TABLE_BITS) // _RANGES), bool)
        slot = (anchor[first] >> np.uint64(32 - TABLE_BITS)).astype(np.int64)
        bits[0, slot[last > first]] = True
        bits[1, slot[words[first] != words[last]]] = True
        crowded = (anchor[first[last - first >= most]] | np.uint64(r << 24)).astype(np.uint32)
        return pa.RecordBatch.from_pydict({"range": pa.array([r], pa.int32()), "crowded": pa.array([crowded.tobytes()]),
                                           "bits": pa.array([zlib.compress(np.packbits(bits).tobytes(), 1)])})

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            for r, raw in zip(batch.column("range").to_pylist(), batch.column("words").to_pylist()):
                if r != at and held:
                    yield judge(at, held)
                    held = []
                at = r
                held.append(raw)
        if held:
            yield judge(at, held)

    sent = texts.mapInArrow(send, "range int, words binary").repartition("range").sortWithinPartitions("range")
    table = np.zeros((2, _RANGES, (1 << TABLE_BITS) // _RANGES // 8), np.uint8)
    crowded = [np.zeros(0, np.uint32)]
    for row in sent.mapInArrow(gather, "range int, crowded binary, bits binary").toLocalIterator():
        table[:, row["range"]] = np.frombuffer(zlib.decompress(row["bits"]), np.uint8).reshape(2, -1)
        crowded.append(np.frombuffer(row["crowded"], np.uint32))
    return table.reshape(2, -1), np.sort(np.concatenate(crowded))


def earliest(texts: list[bytes], ids: np.ndarray, length: int) -> np.ndarray:
    """For every byte of the joined texts the smallest id of a text that holds the window starting there.

    The distinct texts are dealt into parts, each part gets its transform, and
    the transforms are merged up to ``length`` bytes: runs of equal prefixes are
    the repeated windows, and all others are held by their own text alone. A zero byte ends every text, so others are raised by
    one and byte 255, which UTF-8 never holds, has no place.
    """
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    offsets = np.append(0, np.cumsum(sizes))
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)
    cuts = sorted({len(texts) * i // PARTS for i in range(PARTS + 1)})
    parts: list[Transform] = [transform(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], int(offsets[a]))
                              for a, b in zip(cuts, cuts[1:])]
    starts, run = repeated_prefixes(parts, length)
    found = np.repeat(ids, sizes)
    if len(starts):
        low = np.minimum.reduceat(found[starts], np.flatnonzero(np.append(True, run[1:] != run[:-1])))
        found[starts] = low[run]
    return found


def _repeated_runs(text: np.ndarray, size: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and end of the runs in each piece that an earlier document holds.

    Each distinct text is merged once, with the smallest document that has it.
    """
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(t, len(number)) for t in text], np.int64)
    smallest = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(smallest, which, doc)
    first = earliest(list(number), smallest, length)
    at = np.append(0, np.cumsum([len(t) + 1 for t in number]))
    # The windows of all rows in one line; a run begins where the window before isn't repeated or is another row's.
    windows = size.astype(np.int64) - length + 1
    begin = np.cumsum(windows) - windows
    place = np.arange(int(windows.sum())) - np.repeat(begin, windows)
    before = first[np.repeat(at[which], windows) + place] < np.repeat(doc, windows)
    starts = np.flatnonzero(before & ((place == 0) | ~np.append(False, before[:-1])))
    ends = np.flatnonzero(before & np.append((place[1:] == 0) | ~before[1:], True))
    return np.searchsorted(begin, starts, side="right") - 1, place[starts], place[ends] + length


#: Texts known by a hash of 128 bits: its halves, document, copy, first byte and end.
Strings = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _windows(raw: bytes, first: np.ndarray, count: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The piece and first byte of every window of some pieces, and the halves of its hash, one row each."""
    piece = np.repeat(np.arange(len(first)), count)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + first[piece]
    digests = b"".join([blake2b(raw[a:a + length], digest_size=16).digest() for a in at.tolist()])
    return piece, at, np.frombuffer(digests, np.uint64).reshape(-1, 2).T


def _held_earlier(strings: Strings) -> np.ndarray:
    """Whether a smaller document among these holds the same string."""
    high, low, doc = strings[:3]
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    begins = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[:len(order)])
    found = np.zeros(len(order), bool)
    if len(order):
        smallest = np.minimum.reduceat(doc[order], begins)
        found[order] = np.repeat(smallest, np.diff(np.append(begins, len(order)))) < doc[order]
    return found


def _joined_runs(doc: np.ndarray, copy: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same bytes of each document in fewer runs."""
    if not len(doc):
        return doc, copy, start, end
    order = np.lexsort((start, copy, doc))
    doc, copy, start, end = doc[order], copy[order], start[order], end[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (copy[1:] != copy[:-1]) | (start[1:] > end[:-1])))
    return doc[first], copy[first], start[first], np.maximum.reduceat(end, first)


def remove_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller ``key``.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the
    bytes that are left. Strings are judged on the input, and none crosses
    documents. NULL texts are empty; NULL keys count as smaller than all
    others; rows with the same key never remove from each other.

    Windows are dealt out by their anchor, so that equal ones meet. Only pieces
    whose anchor occurs in several documents are sent at all, and with their
    text only where the pieces around an anchor differ. If these are too many to
    be merged at once, as around the start of a passage that very many documents
    hold after different text, their windows are dealt out one by one, by a hash
    of 128 bits. Of equal strings a task sends only those of its smallest
    document; the others are repeats whatever the other tasks hold.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key), F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63))).alias("doc"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    # Rows with the same key are told apart by their text.
    rows = rows.withColumn("copy", F.hash("text"))
    table, crowded = anchor_tables(rows.select("text"), length)
    tables = spark.sparkContext.broadcast((zlib.compress(table.tobytes(), 1), crowded))

    lots = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        strings: list[Strings] = []
        packed, crowded = tables.value
        shared, differing = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(2, -1)
        bit = lambda table, slot: (table[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)
        for batch in slices(batches, "text"):
            data, offsets, _ = _joined(batch)
            found = pieces(data, offsets, length)
            pick = bit(shared, (found[0] >> np.uint64(64 - TABLE_BITS)).astype(np.int64))
            hashes, first, count, owner, text = (column[pick] for column in found)
            anchor, raw = (hashes >> np.uint64(32)).astype(np.uint32), data.tobytes()
            doc, copy = batch.column("doc").to_numpy()[owner], batch.column("copy").to_numpy()[owner]
            start, size = (first - offsets[owner]).astype(np.int32), (count + length - 1).astype(np.int32)
            differs = bit(differing, (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64))
            many = differs & (np.searchsorted(crowded, anchor, side="right") > np.searchsorted(crowded, anchor))
            strings.append(tuple(c[~differs] for c in (hashes, text, doc, copy, start, start + size)))
            if many.any():
                piece, at, (high, low) = _windows(raw, first[many], count[many], length)
                at = (at - offsets[owner[many]][piece]).astype(np.int32)
                strings.append((high, low, doc[many][piece], copy[many][piece], at, at + np.int32(length)))
            merged = differs & ~many
            held.append((*(c[merged] for c in (anchor, doc, copy, start, size)),
                         np.array([raw[a:a + n] for a, n in zip(first[merged].tolist(), size[merged].tolist())], object)))
            if len(held) == SLICES_SENT:
                yield _packed(held, strings, lots)
                held, strings = [], []
        if held:
            yield _packed(held, strings, lots)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, copy, start, end in _runs_by_lot(batches, length):
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(copy), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                                             names=["doc", "copy", "from", "to"])

    sent = (rows.select("doc", "copy", "text").mapInArrow(cut, "lot int, pieces binary")
            .repartition(lots, "lot").sortWithinPartitions("lot"))
    runs = (sent.mapInArrow(compare, "doc bigint, copy int, `from` int, `to` int")
            .groupBy("doc", "copy").agg(F.collect_list(F.struct("from", "to")).alias("runs")))
    schema = docs.select(F.col(key), *[F.lit(0).cast("bigint").alias(c) for c in ("n_bytes", "n_removed", "n_spans")],
                         F.lit(b"").alias("kept")).schema

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets, _ = _joined(batch)
            removed, spans, kept = _without(data, offsets, batch.column("runs"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets), pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names=schema.names)

    return (rows.join(runs, ["doc", "copy"], "left").select(key, "text", "runs").mapInArrow(remove, schema))


def _without(data: np.ndarray, offsets: np.ndarray, runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """For each text the number of bytes and of joined runs removed, and the bytes that are left."""
    flat = runs.flatten()
    shift = np.repeat(offsets[:-1], pc.fill_null(pc.list_value_length(runs), 0).to_numpy(zero_copy_only=False))
    depth = np.zeros(len(data) + 1, np.int32)
    np.add.at(depth, shift + flat.field("from").to_numpy(), 1)
    np.add.at(depth, shift + flat.field("to").to_numpy(), -1)
    gone = np.cumsum(depth[:-1]) > 0
    begins = gone & ~np.append(False, gone[:-1])[:len(gone)]
    # A text's first byte begins a run of its own, even right after one that ends the text before.
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = gone[heads]
    total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    removed, left = total(gone), data[~gone].tobytes()
    ends = np.cumsum(np.diff(offsets) - removed).tolist()
    return removed, total(begins), [left[a:b] for a, b in zip([0, *ends], ends)]


def _packed(held: list[tuple[np.ndarray, ...]], strings: list[Strings], lots: int) -> pa.RecordBatch:
    """One compressed block for each lot: columns of pieces, of strings and of runs known to be repeats."""
    pieces_sent, every = tuple(map(np.concatenate, zip(*held))), tuple(map(np.concatenate, zip(*strings)))
    known = _held_earlier(every)
    runs = _joined_runs(*(c[known] for c in every[2:]))
    groups = [_dealt(pieces_sent, pieces_sent[0], lots), _dealt(tuple(c[~known] for c in every), every[0][~known], lots),
              _dealt(runs, runs[0], lots)]
    codec, blocks = pa.Codec("zstd"), []
    for (*numbers, text), *others in zip(*groups):
        raw = pickle.dumps([[*numbers, b"".join(text)], *others])
        blocks.append(len(raw).to_bytes(8, "little") + codec.compress(raw, asbytes=True))
    return pa.RecordBatch.from_arrays([pa.array(np.arange(lots), pa.int32()), pa.array(blocks, pa.binary())], names=["lot", "pieces"])


def _dealt(columns: tuple[np.ndarray, ...], by: np.ndarray, lots: int) -> Iterator[list[np.ndarray]]:
    """The rows of each lot."""
    lot = (by % by.dtype.type(lots)).astype(np.int64)
    order = np.argsort(lot, kind="stable")
    cuts, columns = np.searchsorted(lot[order], np.arange(lots + 1)), tuple(c[order] for c in columns)
    return ([c[a:b] for c in columns] for a, b in zip(cuts, cuts[1:]))


def _runs_of(blocks: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Document, copy, first byte and end of the repeated runs in a lot.

    Pieces are merged in portions of about ``MERGED_BYTES`` of text, cut only between anchors.
    """
    codec, columns, strings = pa.Codec("zstd"), [], []
    for block in blocks:
        (*numbers, joined), own, known = pickle.loads(codec.decompress(block[8:], int.from_bytes(block[:8], "little"), asbytes=True))
        ends = np.cumsum(numbers[4]).tolist()
        columns.append((*numbers, np.array([joined[a:b] for a, b in zip([0, *ends], ends)] + [None], object)[:-1]))
        strings.append(own)
        if len(known[0]):
            yield tuple(known)
    every = tuple(map(np.concatenate, zip(*strings)))
    repeated = _held_earlier(every)
    yield _joined_runs(*(c[repeated] for c in every[2:]))
    columns = list(map(np.concatenate, zip(*columns)))
    order = np.argsort(columns[0], kind="stable")
    anchor, doc, copy, start, size, text = (c[order] for c in columns)
    begins = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
    portion = np.cumsum(size, dtype=np.int64)[begins] // MERGED_BYTES
    cuts = begins[np.append(True, portion[1:] != portion[:-1])[:len(begins)]].tolist()
    for a, b in zip(cuts, [*cuts[1:], len(anchor)]):
        row, begin, end = _repeated_runs(text[a:b], size[a:b], doc[a:b], length)
        row += a
        yield doc[row], copy[row], start[row] + begin, start[row] + end


def _runs_by_lot(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """:func:`_runs_of` for each lot of sorted blocks."""
    at, held = None, []
    for batch in batches:
        for lot, block in zip(batch.column("lot").to_pylist(), batch.column("pieces").to_pylist()):
            if lot != at and held:
                yield from _runs_of(held, length)
                held = []
            at = lot
            held.append(block)
    if held:
        yield from _runs_of(held, length)
