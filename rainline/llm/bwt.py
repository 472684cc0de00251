"""Burrows-Wheeler transforms of string collections, and their merge."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Transform:
    """All rotations of all strings in order: the byte before each, and where each starts."""

    before: np.ndarray
    starts: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray, base: int = 0) -> Transform:
    """The transform of distinct strings, each ending in its only byte 0; built by joining ranks of short prefixes."""
    n = len(data)
    place = np.arange(n)
    first, end = np.repeat(offsets[:-1], np.diff(offsets)), np.repeat(offsets[1:], np.diff(offsets))
    rank, ahead = data.astype(np.int64), np.where(place + 1 < end, place + 1, first)
    order, distinct = place, 0
    while distinct < n:
        # As many ranks as fit into one number are compared at once.
        bits = int(rank.max()).bit_length()
        joined, step = rank, ahead
        for _ in range(max(2, 63 // bits) - 1):
            joined, step = (joined << bits) | rank[step], ahead[step]
        order, ahead = np.argsort(joined), step
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(False, np.diff(joined[order]) != 0))
        distinct = int(rank[order[-1]]) + 1
    previous = np.where(place > first, place - 1, end - 1)
    return Transform(data[previous[order]], order + base)


def repeated_prefixes(parts: list[Transform], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms until rotations are in order by their first ``depth`` bytes.

    The merge is an interleaving of the parts' rows, which never change order
    within their part. From rows in order by k bytes, taking each row's byte
    before it and sorting by that byte alone, stably, gives the order by k + 1
    bytes. Neighbours share k + 1 bytes if the bytes taken are equal and the
    rows they were taken from shared k, so the common prefixes come with it.
    Bytes are taken in pairs, one alone first if ``depth`` is odd.
    A row that shares its prefix with no other never will again, nor will those
    that start before it, so it leaves the merge.

    Returns the starts of the rotations that share their first ``depth`` bytes
    with others, in merged order, and for each the number of its run.
    """
    before = np.concatenate([p.before for p in parts])
    starts = np.concatenate([p.starts for p in parts])
    # The row of the rotation that starts one byte earlier: rows with equal bytes before them keep their order.
    earlier, base = np.empty(len(before), np.int32), 0
    for p in parts:
        earlier[base + np.argsort(p.before, kind="stable")] = np.arange(base, base + len(p.before))
        base += len(p.before)
    pair, before_pair = before[earlier].astype(np.uint16) << 8 | before, earlier[earlier]
    row, run = np.arange(len(before), dtype=np.int32), np.zeros(len(before), np.int32)
    for symbol, step in [(before, earlier)] * (depth % 2) + [(pair, before_pair)] * (depth // 2):
        taken = symbol[row]
        order = np.argsort(taken, kind="stable")
        byte, shared, row = taken[order], run[order], step[row[order]]
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (byte[1:] != byte[:-1]) | (shared[1:] != shared[:-1])
        together = ~(new[:-1] & new[1:])
        row, run = row[together], np.cumsum(new[:-1][together], dtype=np.int32) - 1
    return starts[row], run
