"""Running a function on each row of an Arrow batch inside ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def longs(arrays: list[np.ndarray]) -> pa.Array:
    """A list<long> column from one 64-bit array per row."""
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate(arrays) if arrays else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def in_slices(fn: Callable[[pa.RecordBatch], pa.RecordBatch], rows: int = 256):
    """Apply ``fn`` to small slices of each batch, so that what it allocates stays bounded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield fn(batch.slice(at, rows))

    return run
