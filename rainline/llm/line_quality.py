"""Document quality from the lines: a linear-chain CRF that labels every line good or bad."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainline.llm import crf
from rainline.llm.batches import slices, utf8_bytes

#: Labelled documents the field is fitted on: those with the smallest hash of their id.
TRAINING_DOCUMENTS = 3000
#: Labelled documents with more lines are left out of the fit, so its size is bounded.
TRAINING_LINES = 400

_SYMBOLS, _MARKS, _DIGITS = b"#$%&*<>@[]\\^_`{|}~=+", b"!?", b"0123456789"
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
OWN_FEATURES = 11


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A row for each line that holds a word, with its neighbours' features beside its own; and the lines' lengths."""
    rows, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        size, n = len(line), len(words)
        share = lambda chars: (size - len(line.translate(None, chars))) / size
        upper, lower = share(_UPPER), share(_LOWER)
        rows.append((1.0, n < 3, min(size / n, 20) / 20, min(1, 4 * share(_SYMBOLS)), min(1, 8 * share(_MARKS)), share(_DIGITS),
                     upper / (upper + lower + 1e-9), len(set(words)) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
                     line in seen, min(n, 64) / 64))
        sizes.append(size)
        seen.add(line)
    if not rows:
        return np.zeros((0, 3 * OWN_FEATURES)), np.zeros(0)
    own = np.array(rows, float)
    none = np.zeros((1, OWN_FEATURES))
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])]), np.array(sizes, float)


@dataclass
class LineModel:
    """The field over lines, and what turns a document's mean into the probability of its label."""

    field: crf.Field
    calibration: crf.Field

    def scores(self, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """A score for each document, from its :func:`line_features`."""
        return crf.marginals(_mean_features(_means(self.field, found)) @ self.calibration.weights, self.calibration.moves,
                             np.ones(len(found), np.int64))[:, 1]


def _means(field: crf.Field, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The mean probability of a good line in each document, weighted by the lines' bytes; 0 without lines."""
    lengths = np.array([len(f) for f, _ in found], np.int64)
    good = crf.marginals(np.vstack([f for f, _ in found]) @ field.weights, field.moves, lengths)[:, 1]
    sizes = np.concatenate([s for _, s in found])
    owner = np.repeat(np.arange(len(found)), lengths)
    return np.bincount(owner, sizes * good, len(found)) / np.maximum(np.bincount(owner, sizes, len(found)), 1)


def _mean_features(mean: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(mean)), 4 * mean - 2])


def fit_lines(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> LineModel:
    """Fit the field on a bounded sample of labelled documents.

    Every line carries its document's label. A second field, over single
    positions and so a logistic regression, calibrates the documents' means. Only line features of at most
    ``TRAINING_DOCUMENTS`` documents come to the driver. Documents labelled
    more than once count with their lowest label. Without any labelled text the
    field knows nothing and scores every line one half.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.min(label).cast("int").alias("label"))
              .orderBy(F.xxhash64(key), key).limit(TRAINING_DOCUMENTS))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [line_features(t) for t in utf8_bytes(batch.column("text")).to_pylist()]
            keep = [i for i, (f, _) in enumerate(found) if 0 < len(f) <= TRAINING_LINES]
            packed = [np.column_stack(found[i]).astype("<f4").tobytes() for i in keep]
            yield pa.RecordBatch.from_arrays([batch.column("label").take(pa.array(keep, pa.int64())), pa.array(packed, pa.binary())],
                                             names=["label", "lines"])

    rows = (docs.select(key, F.col(text).cast("binary").alias("text")).join(F.broadcast(chosen), key)
            .select("label", "text").mapInArrow(run, "label int, lines binary").collect())
    rows.sort(key=lambda r: (r["label"], bytes(r["lines"])))
    lines = [np.frombuffer(r["lines"], "<f4").reshape(-1, 3 * OWN_FEATURES + 1).astype(float) for r in rows]
    unfitted = lambda features: crf.Field(np.zeros((features, 2)), np.zeros((2, 2)))
    if not lines:
        return LineModel(unfitted(3 * OWN_FEATURES), unfitted(2))
    found, truth = [(f[:, :-1], f[:, -1]) for f in lines], np.array([r["label"] for r in rows])
    lengths = np.array(list(map(len, lines)))
    field = crf.train(np.vstack([f for f, _ in found]), np.repeat(truth, lengths), lengths, 2)
    return LineModel(field, crf.train(_mean_features(_means(field, found)), truth, np.ones(len(found), np.int64), 2, penalty=1e-4, rounds=600))


def score_documents(docs: DataFrame, model: LineModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1, higher is better) and ``n_lines`` of every document.

    The score is the calibrated mean probability of a good line, weighted by
    the lines' bytes. Lines without a word don't count; texts without any word,
    NULL ones too, have mean 0 and so the lowest score. Repeated rows score alike.
    """
    schema = docs.select(F.col(key), F.lit(0.0).alias("score"), F.lit(0).alias("n_lines")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [line_features(t) for t in utf8_bytes(batch.column("text")).to_pylist()]
            lengths = np.array([len(f) for f, _ in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(found)), pa.array(lengths, pa.int32())],
                                             names=schema.names)

    return docs.select(F.col(key), F.col(text).cast("binary").alias("text")).mapInArrow(run, schema)
