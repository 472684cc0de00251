"""Document fingerprints by consistent weighted sampling.

A text is the multiset of its word shingles. Each sample of its fingerprint
picks one shingle with a chance in proportion to how often the text holds it,
and texts pick alike: two fingerprints agree in a sample with the probability of
their generalised Jaccard similarity, the sum over shingles of the smaller count
divided by that of the larger.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from rainline.llm.batches import slices, utf8_bytes
from rainline.llm.shingles import mix

#: Samples in a fingerprint; each takes 4 hex digits.
SAMPLES = 128
#: Text bytes whose shingles are sampled at once: small enough to stay in a core's cache.
SLICE_BYTES = 256 << 10
#: Kinds of random draws that a shingle meets in a sample.
_DRAWS = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def fingerprint(text: Column | str, shingle_words: int = 5) -> Column:
    """The fingerprint of a text as hex digits, 4 for each sample.

    Words are runs without ASCII white space, A-Z lower-cased; fewer words than
    a shingle make one shingle. Texts without words, and NULL, get zeros.
    """
    @F.arrow_udf(StringType())
    def sample(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        codes = [signatures(utf8_bytes(s.column("text")), shingle_words) for s in slices([batch], "text", SLICE_BYTES)]
        return pa.array([row.tobytes().hex() for part in codes for row in part], pa.string())

    return sample(F.col(text) if isinstance(text, str) else text)


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of samples in which two fingerprints agree; NULL if either is."""
    known = pc.and_(pc.is_valid(a), pc.is_valid(b))
    left, right = (np.frombuffer("".join(x.filter(known).to_pylist()).encode(), "S4").reshape(-1, SAMPLES) for x in (a, b))
    return pc.replace_with_mask(pa.nulls(len(a), pa.float64()), known, pa.array((left == right).mean(axis=1)))


def signatures(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """One row of ``SAMPLES`` 16-bit codes for each text."""
    found = np.zeros((len(texts), SAMPLES), ">u2")
    owner, term, count = shingle_counts(texts, shingle_words)
    if not len(owner):
        return found
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    often = np.flatnonzero(count > 1)
    log_count = np.log(count[often])
    gamma_r, gamma_c, shift, alone = _draws()
    for i, factor in enumerate(_factors()):
        drawn = term * factor
        kind = (drawn >> _U(48)).astype(np.intp)
        key = alone[kind]
        # A shingle that occurs once is always in step 0; others step up with the logarithm of their count.
        r, b = gamma_r[kind[often]], shift[kind[often]]
        step = np.floor(log_count / r + b)
        key[often] = _as_key(gamma_c[kind[often]] * np.exp(-r * (step - b + 1)))
        name = (drawn >> _U(16)) & _U(0xFFFFFFFF)
        name[often] ^= (step.astype(np.uint64) * _U(0x85EBCA6B)) & _U(0xFFFFFFFF)
        least = np.minimum.reduceat(key | name, first)
        found[owner[first], i] = mix(least & _U(0xFFFFFFFF)) >> _U(48)
    return found


def shingle_counts(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: the text's index (ascending), a hash and how often it occurs."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    solid = _SOLID[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = np.cumsum(lengths)[:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = solid[cuts]
    # Without white space, with the first byte of each word marked, a shingle is one run of bytes.
    letters = data[solid].astype(np.intp) + 256 * begins[solid]
    powers, inverse = _powers(max(len(letters) + 1, SLICE_BYTES + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER[letters] * powers[:len(letters)])])
    starts = np.append(np.flatnonzero(letters >= 256), len(letters))
    words = np.bincount(np.searchsorted(np.cumsum(lengths), np.flatnonzero(begins), side="right"), minlength=len(lengths))
    shingles = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    owner = np.repeat(np.arange(len(lengths)), shingles)
    if not len(owner):
        return owner, np.zeros(0, np.uint64), owner
    last = np.cumsum(words)
    begin = np.arange(len(owner)) + np.repeat(last - words - np.cumsum(shingles) + shingles, shingles)
    end = np.minimum(begin + size, last[owner])
    hashes = mix((sums[starts[end]] - sums[starts[begin]]) * inverse[starts[begin]])
    # Texts in a slice are few, so their index fits beside 40 bits of hash.
    bits = _U(64 - max(1, int(len(lengths)).bit_length()))
    ordered = np.sort((owner.astype(np.uint64) << bits) | (hashes & ((_U(1) << bits) - _U(1))))
    distinct = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    term = ordered[distinct]
    return ((term >> bits).astype(np.int64), mix(term & _U(0xFFFFFFFFFF)), np.diff(distinct, append=len(ordered)))


_SOLID = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_rng = np.random.default_rng(12)
_LETTER = _rng.integers(0, 1 << 63, 512, dtype=np.uint64) * _U(2) + _U(1)
_LETTER[65:91], _LETTER[321:347] = _LETTER[97:123], _LETTER[353:379]


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.append(_U(1), np.full(n, b, np.uint64))) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _uniform(column: int) -> np.ndarray:
    values = mix(np.arange(1, _DRAWS + 1, dtype=np.uint64) * _U(8) + _U(column))
    return ((values >> _U(11)).astype(np.float64) + 0.5) / (1 << 53)


@lru_cache(1)
def _factors() -> np.ndarray:
    return mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * _U(_BASE)) | _U(1)


@lru_cache(1)
def _draws() -> tuple[np.ndarray, ...]:
    """Gamma(2, 1) values r and c, a uniform shift, and the key they give a shingle that occurs once."""
    r, c = (-np.log(_uniform(k) * _uniform(k + 1)) for k in (0, 2))
    b = _uniform(4)
    return r, c, b, _as_key(c * np.exp(-r * (1 - b)))


def _as_key(value: np.ndarray) -> np.ndarray:
    """Positive numbers as upper halves of 64-bit keys in the same order."""
    return value.astype(np.float32).view(np.uint32).astype(np.uint64) << _U(32)
