"""Cutting Arrow columns into runs of bounded size inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text turned into Python strings at once.
RUN_BYTES = 4 << 20


def byte_runs(texts: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of consecutive rows holding about ``limit`` bytes, one row at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    if len(sizes) == 0:
        return
    run = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(run)) + 1, [len(sizes)]])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield a, b - a
