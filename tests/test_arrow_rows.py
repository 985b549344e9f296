"""Rows of array columns as NumPy arrays: a slice converts its own values only."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa

from gridfall.functions import arrow


def test_slices_convert_only_their_own_values():
    column = arrow.cells_array([np.full(1000, n) if n % 2 else np.full(1000, np.nan) for n in range(20_000)])
    start = time.monotonic()
    rows = [arrow.numpy_rows(column.slice(n, 1))[0] for n in range(len(column))]
    assert time.monotonic() - start < 20
    assert all(len(row) == 1000 for row in rows) and rows[7][0] == 7 and np.isnan(rows[8]).all()


def test_rows_one_after_another():
    column = pa.array([[1.0, None], None, [], [3.0]] * 10)
    got = [[None if np.isnan(v) else v for v in row] for row in arrow.each_row(column)]
    assert got == [[1.0, None], [], [], [3.0]] * 10
