"""Building Arrow columns of rasters from NumPy arrays without per-cell Python objects."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Cells that one outgoing record batch holds before the next one starts (8 bytes each).
BATCH_CELLS = 500_000


def cells_array(arrays: list) -> pa.Array:
    """``list<double>`` column from float64 arrays (NaN -> NULL); ``None`` gives a NULL row."""
    lengths = [0 if a is None else len(a) for a in arrays]
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    flat = np.concatenate([a for a in arrays if a is not None]) if any(a is not None for a in arrays) else np.zeros(0)
    values = pa.array(flat.astype("float64"), mask=np.isnan(flat))
    mask = pa.array([a is None for a in arrays])
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=mask)


def bands_array(rasters: list) -> pa.Array:
    """``list<list<double>>`` column: one list per band of each raster (``None`` = NULL)."""
    outer = np.zeros(len(rasters) + 1, dtype=np.int32)
    inner_arrays = []
    for i, bands in enumerate(rasters):
        n = 0 if bands is None else len(bands)
        outer[i + 1] = outer[i] + n
        if bands:
            inner_arrays.extend(bands)
    inner = cells_array(inner_arrays) if inner_arrays else pa.array([], type=pa.list_(pa.float64()))
    mask = pa.array([b is None for b in rasters])
    return pa.ListArray.from_arrays(pa.array(outer), inner, mask=mask)


def tags_array(tag_dicts: list) -> pa.Array:
    """``map<string,string>`` column from dicts (``None`` gives NULL)."""
    offsets = [0]
    keys, items = [], []
    for d in tag_dicts:
        for k, v in (d or {}).items():
            keys.append(k)
            items.append(v)
        offsets.append(len(keys))
    mask = pa.array([d is None for d in tag_dicts])
    return pa.MapArray.from_arrays(
        pa.array(offsets, type=pa.int32()), pa.array(keys, type=pa.string()), pa.array(items, type=pa.string()), mask=mask
    )


def numpy_rows(column: pa.ListArray) -> list[np.ndarray]:
    """Each row of a ``list<double>`` column as float64, NaN for NULL; a NULL row is empty."""
    offsets = column.offsets.to_numpy()
    # A slice of a column still has the values of the whole column; only its own are converted.
    own = column.values.slice(offsets[0], offsets[-1] - offsets[0])
    flat, offsets = own.to_numpy(zero_copy_only=False).astype("float64", copy=False), offsets - offsets[0]
    return [flat[a:b] for a, b in zip(offsets, offsets[1:])]


def each_row(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The arrays of :func:`numpy_rows` one after another, with only a few rows converted at a time."""
    for start in range(0, len(column), 16):
        # Copies, so that a row that is kept doesn't hold the memory of the others.
        yield from (cells.copy() for cells in numpy_rows(column.slice(start, 16)))


def row_batches(batch: pa.RecordBatch, keep: list[str], names: list[str], rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Record batches of new rows, each from one row of ``batch``.

    ``rows`` yields ``(row number, *integers, cells)``. The result has the columns ``keep``
    of that row, the integers and the cells under ``names``. Memory stays bounded: a batch
    is sent off once it holds :data:`BATCH_CELLS` cells.
    """
    def build(pending: list[tuple]) -> pa.RecordBatch:
        source, *integers, cells = zip(*pending)
        return pa.RecordBatch.from_arrays(
            [batch.column(k).take(pa.array(source)) for k in keep]
            + [pa.array(i, pa.int32()) for i in integers] + [cells_array(list(cells))],
            names=keep + names,
        )

    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += len(row[-1])
        if size >= BATCH_CELLS:
            yield build(pending)
            pending, size = [], 0
    if pending:
        yield build(pending)
