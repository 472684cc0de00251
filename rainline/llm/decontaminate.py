"""Finding test items inside training documents.

Size-partitioned MinHash containment search: a short item inside a long
document barely changes the document's own MinHash, so documents are sketched in blocks,
for each size class of items in blocks of that size. Blocks sharing a minimum
with an item are only candidates; the words themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainline.llm.batches import slices, utf8_bytes
from rainline.llm.shingles import mix, shingle_hashes, word_list
from rainline.session import checkpoint_root

SHINGLE_WORDS = 5
#: Minima in a sketch. An item of which a document holds 0.8 is missed by one minimum with a probability of at most
#: 0.6, and by all of them in about one case in a million.
MINIMA = 28
#: Items sent to the tasks at once; a larger benchmark takes more passes over the documents.
ITEMS_PER_PASS = 20_000
#: Text bytes of these items, unless a single one is longer: their shingles take many times as much memory.
ITEM_BYTES_PER_PASS = 4 << 20
_FILTER_BITS = 22
_FACTORS = np.random.default_rng(7).integers(1, 1 << 62, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*[words[k:] for k in range(SHINGLE_WORDS)]))


def _minima(hashes: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    """The k-th minimum of each run of hashes, as the upper 32 bits of a product."""
    return np.minimum.reduceat((hashes * _FACTORS[k]) >> np.uint64(32), starts)


class ItemIndex:
    """Sketches of test items by size class, and their shingles."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items = [(key, shingles) for key, text in items if (shingles := _shingles(word_list((text or "").encode())))]
        texts = [(text or "").encode() for _, text in items if _shingles(word_list((text or "").encode()))]
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.cumsum([0, *map(len, texts)])
        hashes, owner = shingle_hashes(data, offsets, SHINGLE_WORDS)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
        sizes = np.array([len(s) for _, s in self.items], np.int64)
        self.classes = {}
        item_class = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        minima = [_minima(hashes, starts, k) for k in range(MINIMA)] if len(starts) else []
        for c in sorted(set(item_class.tolist())):
            own = np.flatnonzero(item_class == c)
            keys = np.concatenate([_slot(minima[k][own], k) for k in range(MINIMA)])
            ids = np.tile(own, MINIMA)
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.classes[c] = keys[order], ids[order], seen


def _slot(minimum: np.ndarray, k: int) -> np.ndarray:
    return mix(minimum + (np.uint64(k + 1) << np.uint64(32)))


def candidates(index: ItemIndex, data: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
    """Pairs (text, item) of which a window and the item share a minimum.

    The shingles of a text are cut into blocks of 2, 4, 8 ... An item of a
    class from n to 2n - 1 shingles is looked up in the blocks of n. Its smallest
    shingle lies in some block, and is that block's minimum too unless one of
    fewer than n foreign shingles there is smaller, so at least every other
    minimum finds it. Blocks of a class are pairs of the class below.
    """
    hashes, owner = shingle_hashes(data, offsets, SHINGLE_WORDS)
    found: set[tuple[int, int]] = set()
    if not len(hashes) or not index.classes:
        return found
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    place = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
    lowest = min(index.classes)
    for k in range(MINIMA):
        block = np.flatnonzero(place % (1 << lowest) == 0)
        low, text, nth = _minima(hashes, block, k), owner[block], place[block] >> lowest
        for c in range(lowest, max(index.classes) + 1):
            if c > lowest:
                keep = np.flatnonzero(nth % 2 == 0)
                low, text, nth = np.minimum.reduceat(low, keep), text[keep], nth[keep] >> 1
            if c not in index.classes:
                continue
            keys, items, seen = index.classes[c]
            slot = _slot(low, k)
            hit = np.flatnonzero(seen[slot >> np.uint64(64 - _FILTER_BITS)])
            left, right = np.searchsorted(keys, slot[hit]), np.searchsorted(keys, slot[hit], side="right")
            for h, a, b in zip(hit[left < right].tolist(), left[left < right].tolist(), right[left < right].tolist()):
                found.update((int(text[h]), item) for item in items[a:b].tolist())
    return found


def leaks_in(index: ItemIndex, texts: pa.Array, containment: float) -> list[tuple[int, int, int]]:
    """(text, item, shared shingles) wherever a text holds that share of an item's distinct shingles."""
    values = utf8_bytes(texts).to_pylist()
    lengths = np.array([0, *map(len, values)], np.int64)
    found, held, at = [], None, -1
    for text, item in sorted(candidates(index, np.frombuffer(b"".join(values), np.uint8), np.cumsum(lengths))):
        if text != at:
            held, at = _shingles(word_list(values[text])), text
        shingles = index.items[item][1]
        shared = len(shingles & held)
        if shared >= containment * len(shingles):
            found.append((text, item, shared))
    return found


def _indexes(items: DataFrame, key: str, text: str) -> Iterator[ItemIndex]:
    """One index for each bounded block of items, whatever the size of the benchmark."""
    block: list[tuple[object, str]] = []
    held = 0
    for row in items.select(key, text).distinct().toLocalIterator():
        size = len((row[1] or "").encode())
        if block and (len(block) == ITEMS_PER_PASS or held + size > ITEM_BYTES_PER_PASS):
            yield ItemIndex(block)
            block, held = [], 0
        block.append((row[0], row[1]))
        held += size
    if block:
        yield ItemIndex(block)


def _passes(items: DataFrame, key: str, text: str) -> Iterator[tuple[Broadcast, bool]]:
    """The indexes one after the other, sent to all tasks, and whether another follows; each is released for the next."""
    indexes = _indexes(items, key, text)
    index = next(indexes, None)
    while index:
        following = next(indexes, None)
        sent = items.sparkSession.sparkContext.broadcast(index)
        yield sent, following is not None
        if following:
            sent.destroy()
        index = following


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8, key: str = "doc_id", item_key: str = "item_id",
               text: str = "text") -> DataFrame:
    """Every document that holds at least ``containment`` of an item's distinct five-word shingles.

    Returns both keys, ``n_shingles`` of the item and
    ``n_shared``. Words are compared without case and ASCII punctuation.
    Items of fewer than five words have no shingle and match nothing; neither
    do NULL and empty texts. Repeated documents are reported as often as they
    occur. Documents are read once for every ``ITEMS_PER_PASS`` items or
    ``ITEM_BYTES_PER_PASS`` bytes of them, without a shuffle; between passes what
    was found is written to ``spark.checkpoint.dir``. No rows give no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    schema = (StructType([docs.schema[key], items.schema[item_key]])
              .add("n_shingles", "long").add("n_shared", "long"))
    source = docs.select(F.col(key), F.col(text).cast("binary").alias("text"))
    result = None
    for sent, more in _passes(items, item_key, text):
        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known = sent.value
            for batch in slices(batches, "text"):
                found = leaks_in(known, batch.column("text"), containment)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([t for t, _, _ in found])),
                         pa.array([known.items[i][0] for _, i, _ in found]),
                         pa.array([len(known.items[i][1]) for _, i, _ in found], pa.int64()),
                         pa.array([n for _, _, n in found], pa.int64())], names=schema.names)

        leaks = source.mapInArrow(run, schema)
        leaks = leaks.checkpoint() if more else leaks
        result = leaks if result is None else result.unionByName(leaks)
    return spark.createDataFrame([], schema) if result is None else result


def drop_leaking(docs: DataFrame, items: DataFrame, containment: float = 0.8, item_key: str = "item_id",
                 text: str = "text") -> DataFrame:
    """The documents, all columns, in which :func:`find_leaks` finds no item; written between passes."""
    checkpoint_root(docs.sparkSession)
    for sent, more in _passes(items, item_key, text):
        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text):
                leaking = {t for t, _, _ in leaks_in(sent.value, batch.column(text), containment)}
                yield batch.filter(pa.array([i not in leaking for i in range(batch.num_rows)], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
        docs = docs.checkpoint() if more else docs
    return docs
