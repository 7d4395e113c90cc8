"""Helpers for the NumPy and Arrow code that runs inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes add up to at most ``limit`` plus one row."""
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def slice_by_text_bytes(
    texts: pa.Array, limit: int, row_cost: int = 1
) -> Iterator[slice]:
    """``slices`` by UTF-8 bytes, so that working memory doesn't follow Arrow's batch size."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + row_cost, limit)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges with the given starts and lengths, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())
