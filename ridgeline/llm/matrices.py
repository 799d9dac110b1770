"""Rows of different lengths as zero-padded numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def flat_lists(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The values of a list column without nulls, and where each list begins and how long it is."""
    lists = column.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets[:-1] - offsets[0], np.diff(offsets)


def padded(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` for each run of ``values``, cut or filled up with zeros."""
    places = np.arange(width)
    inside = places < sizes[:, None]
    out = np.zeros(inside.shape, values.dtype)
    out[inside] = values[(begins[:, None] + places)[inside]]
    return out
