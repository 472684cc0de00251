"""Reading documents inside Python tasks: Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once by vectorised code.
SLICE_BYTES = 4 << 20


def utf8_bytes(column: pa.Array) -> pa.Array:
    """A text column as binary values, empty where the text is NULL."""
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(utf8_bytes(batch.column(text))).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
