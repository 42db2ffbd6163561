"""Convert between Arrow batches and Python rows in bounded memory.

Texts range from empty to several megabytes, and the data derived from them is often several times larger.
Sizing batches by bytes instead of row count keeps task memory stable regardless of the length distribution.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 * 1024 * 1024


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples, converting about ``BATCH_BYTES`` to Python objects at a time."""
    for batch in batches:
        chunk_rows = max(1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, chunk_rows):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_rows).columns
                )
            )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so each slice, excluding its last row, has under ``limit`` bytes in a binary ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
        )
        for start, end in itertools.pairwise([*starts, len(batch)]):
            yield batch[start:end]


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Buffer tuples into Arrow batches of about ``BATCH_BYTES`` each."""
    rows = iter(rows)
    while True:
        buffer, buffer_bytes = [], 0
        for row in rows:
            buffer.append(row)
            buffer_bytes += (
                sum(
                    len(value) if isinstance(value, (bytes, str, np.ndarray)) else 8
                    for value in row
                )
                + 64
            )
            if buffer_bytes >= BATCH_BYTES:
                break
        if not buffer:
            return
        yield pa.record_batch(
            [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*buffer), schema.types)
            ],
            schema,
        )
