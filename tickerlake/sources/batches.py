"""Arrow batches of saved pages, cut so that parsing one piece takes little memory."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Executors get this helper with the task itself, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1 << 20


def pieces(batches: Iterator[pa.RecordBatch], column: str = "body") -> Iterator[pa.RecordBatch]:
    """Slices with about :data:`PIECE_BYTES` of text in ``column``, at least one row each.

    A batch is limited by its rows, and parsed pages take many times the memory of their text.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        piece = (np.cumsum(sizes, dtype=np.int64) - sizes) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
