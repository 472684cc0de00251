"""Token ids of whole corpora as equal-length sequences in Arrow files."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rainline.llm.batches import slices, utf8_bytes

#: Sequences in an Arrow batch.
BATCH_ROWS = 512
#: Distinct words whose ids a Python process remembers.
CACHED_WORDS = 500_000

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: The last characters of a text of blanks beyond ASCII, as UTF-8.
_WIDE_BLANKS = {c.encode() for c in map(chr, range(128, 1 << 16)) if c.isspace()}


class Encoder:
    """Encodes whole texts with a byte-level BPE, each distinct word once.

    The split pattern never joins a word to the white space after it, so the
    ids of a text are the ids of its words, each with the white space before
    it. A Python process keeps its encoder, and the words it knows, for all
    tasks that get it by the same broadcast.
    """

    def __init__(self, tokenizer_json: str, dtype: str):
        self.source, self.dtype = (tokenizer_json, dtype), np.dtype(dtype)
        self.tokenizer = None

    def __reduce__(self) -> tuple:
        return Encoder, self.source

    def _load(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.source[0])
        names = sorted(self.tokenizer.get_vocab().items(), key=lambda item: item[1])
        self.token_bytes = np.zeros(names[-1][1] + 1, np.int64)
        self.token_bytes[[i for _, i in names]] = [len(name) for name, _ in names]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.sizes, self.starts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (UTF-8, never NULL) one after the other, and how many each text has."""
        if not self.tokenizer:
            self._load()
        if len(self.known) > CACHED_WORDS:
            self._forget()
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        raw = b"".join(texts.to_pylist())
        data = np.frombuffer(raw, np.uint8)
        blank = _BLANK[data]
        begins = np.ones(len(data) + 1, bool)
        begins[1:-1] = blank[1:] & ~blank[:-1]
        # White space that begins beyond ASCII goes on: no cut within it.
        for i in (np.flatnonzero(begins[1:-1] & (data[:-1] >= 128)) + 1).tolist():
            begins[i] = raw[i - 2:i] not in _WIDE_BLANKS and raw[i - 3:i] not in _WIDE_BLANKS
        begins[ends] = True
        cuts = np.flatnonzero(begins) if raw else np.zeros(1, np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(raw)])
        found = words.dictionary_encode()
        distinct = found.dictionary.to_pylist()
        self._learn([w for w in distinct if w not in self.known])
        word = np.array([self.known[w] for w in distinct], np.int64)[found.indices.to_numpy()]
        sizes = self.sizes[word]
        before = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.starts[word] - before[:-1], sizes)]
        return ids, np.diff(before[np.searchsorted(cuts, ends)], prepend=0)

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, most of them as one text that is told apart by its tokens' bytes."""
        texts = [w.decode() for w in words]
        joins = [w[:1] in b"\t\n\x0b\x0c\r " and not t[-1:].isspace() for w, t in zip(words, texts)]
        joined = [i for i, j in enumerate(joins) if j]
        single = [i for i, j in enumerate(joins) if not j]
        encoded = self.tokenizer.encode_batch_fast(["".join(texts[i] for i in joined), *[texts[i] for i in single]],
                                                   add_special_tokens=False)
        ids = np.array(encoded[0].ids, np.int64)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(words[i]) for i in joined])) + 1
        sizes = np.concatenate([np.diff(ends, prepend=0), [len(e.ids) for e in encoded[1:]]]).astype(np.int64)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids.astype(self.dtype), *[np.array(e.ids, self.dtype) for e in encoded[1:]]])
        self.known.update(zip([words[i] for i in joined + single], range(len(self.known), len(self.known) + len(words))))


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    uri = re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", folder))  # Spark's names for S3
    return pafs.FileSystem.from_uri(uri if ":" in uri else os.path.abspath(uri))


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, length: int = 2048, end_id: int = 0,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of all texts, in ascending ``key`` order, and return one row for each file.

    A file ``tokens-N.arrow`` holds fixed-size lists of ``length`` ids and, for
    each, a mask that is false on the padding of the file's last sequence. The
    buffers are not compressed, so a reader that maps the file gets any
    sequence without copying. Every text ends with ``end_id``; since that may
    also be an ordinary id, ``documents-N.arrow`` holds each text's key, start
    in the file and count. NULL and empty texts are one ``end_id``; NULL keys
    come first; repeated rows are written as often as they occur.

    A file is written under a name of its task attempt and then renamed, so a
    repeated task replaces it whole. The result has ``part``, ``n_tokens`` and
    ``n_documents``; ``folder`` must be one that all executors share.
    """
    spark = docs.sparkSession
    dtype = id_type(tokenizer_json)
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_json, dtype))
    ordered = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
               .orderBy(F.col("key").asc_nulls_first(), F.xxhash64("text")))
    key_type = pa.string() if dict(docs.dtypes)[key] == "string" else pa.int64()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part, attempt = task.partitionId(), task.taskAttemptId()
        files, root = _open(folder)
        sequence = pa.list_(pa.from_numpy_dtype(np.dtype(dtype)), length)
        schema = pa.schema({"ids": sequence, "mask": pa.list_(pa.bool_(), length)})
        doc_schema = pa.schema({"key": key_type, "start": pa.int64(), "n_tokens": pa.int64()})
        names = [f"{root}/{kind}-{part:05d}.arrow" for kind in ("tokens", "documents")]
        drafts = [f"{name}.{attempt}" for name in names]
        held, start, n_docs = bytearray(), 0, 0
        block = length * np.dtype(dtype).itemsize

        def sequences(raw: bytes, n: int) -> pa.RecordBatch:
            mask = np.arange(len(raw) // np.dtype(dtype).itemsize) < n
            return pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(np.frombuffer(raw, dtype)), type=sequence),
                 pa.FixedSizeListArray.from_arrays(pa.array(mask), length)], schema=schema)

        files.create_dir(root, recursive=True)
        with (files.open_output_stream(drafts[0]) as a, pa.ipc.new_file(a, schema) as tokens,
              files.open_output_stream(drafts[1]) as b, pa.ipc.new_file(b, doc_schema) as documents):
            for batch in slices(batches, "text"):
                ids, counts = encoder.value.encode(utf8_bytes(batch.column("text")))
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                starts = start + np.cumsum(counts) - counts
                documents.write_batch(pa.RecordBatch.from_arrays(
                    [batch.column("key").cast(key_type), pa.array(starts), pa.array(counts)], schema=doc_schema))
                start, n_docs = start + int(counts.sum()), n_docs + len(counts)
                held += ids.tobytes()
                full = len(held) // (block * BATCH_ROWS) * block * BATCH_ROWS
                for at in range(0, full, block * BATCH_ROWS):
                    tokens.write_batch(sequences(bytes(held[at:at + block * BATCH_ROWS]), length * BATCH_ROWS))
                del held[:full]
            if held:
                n = len(held) // np.dtype(dtype).itemsize
                tokens.write_batch(sequences(bytes(held) + bytes(-len(held) % block), n))
        for draft, name in zip(drafts, names):
            files.move(draft, name)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n_tokens": pa.array([start], pa.int64()),
                                          "n_documents": pa.array([n_docs], pa.int64())})

    return ordered.mapInArrow(run, "part int, n_tokens bigint, n_documents bigint")


def id_type(tokenizer_json: str) -> str:
    """The smallest unsigned little-endian type that holds every id."""
    return "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"


def read_sequence(folder: str, part: int, index: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the mask of one sequence; on a mapped local file the ids are not copied."""
    files, root = _open(folder)
    name = f"{root}/tokens-{part:05d}.arrow"
    source = pa.memory_map(name) if isinstance(files, pafs.LocalFileSystem) else files.open_input_file(name)
    batch = pa.ipc.open_file(source).get_batch(index // BATCH_ROWS)
    row = index % BATCH_ROWS
    return batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values.to_numpy(zero_copy_only=False)


def read_documents(written: DataFrame, folder: str, key_type: str = "bigint") -> DataFrame:
    """Each text as the files hold it: ``key``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all texts before it. ``ids_crc32`` covers the
    ids as little-endian unsigned 32-bit integers. ``written`` is what
    :func:`write_token_files` returned, already computed; it has a row for each
    file, and one task reads one file batch by batch.
    """
    spark = written.sparkSession
    rows = sorted((r["part"], r["n_tokens"]) for r in written.collect())
    before = np.cumsum([0, *[n for _, n in rows]]).tolist()
    parts = spark.createDataFrame([(p, b) for (p, _), b in zip(rows, before)], "part int, before bigint")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        for batch in batches:
            for part, offset in zip(batch.column("part").to_pylist(), batch.column("before").to_pylist()):
                with (files.open_input_file(f"{root}/tokens-{part:05d}.arrow") as a,
                      files.open_input_file(f"{root}/documents-{part:05d}.arrow") as b):
                    tokens, documents = pa.ipc.open_file(a), pa.ipc.open_file(b)
                    stream = _ids(tokens)
                    ids = np.zeros(0, "<u4")
                    for k in range(documents.num_record_batches):
                        found = documents.get_batch(k)
                        sums = []
                        for n in found.column("n_tokens").to_pylist():
                            crc = 0
                            while n > len(ids):
                                crc, n = zlib.crc32(ids.tobytes(), crc), n - len(ids)
                                ids = next(stream)
                            crc, ids = zlib.crc32(ids[:n].tobytes(), crc), ids[n:]
                            sums.append(crc)
                        yield pa.RecordBatch.from_arrays(
                            [found.column("key"), pa.array(found.column("start").to_numpy() + offset),
                             found.column("n_tokens"), pa.array(sums, pa.int64())],
                            names=["key", "start", "n_tokens", "ids_crc32"])

    return (parts.repartition(max(1, len(rows)), "part")
            .mapInArrow(run, f"key {key_type}, start bigint, n_tokens bigint, ids_crc32 bigint"))


def _ids(tokens: pa.ipc.RecordBatchFileReader) -> Iterator[np.ndarray]:
    for i in range(tokens.num_record_batches):
        batch = tokens.get_batch(i)
        mask = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
        yield batch.column("ids").flatten().to_numpy()[mask].astype("<u4")
