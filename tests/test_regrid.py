"""Regridding of whole tiles checked against a brute-force gather in NumPy.

The source grid is a small made-up 9x7 raster with NoData holes, a repeated value
(for the mode) and a NoData corner, resampled onto a 1.5x coarser grid.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from gridfall.operators.resample import resample_layer

COLS, ROWS, FACTOR = 9, 7, 1.5
TCOLS, TROWS = math.ceil(COLS / FACTOR), math.ceil(ROWS / FACTOR)


def _grid() -> np.ndarray:
    g = np.arange(COLS * ROWS, dtype="float64").reshape(ROWS, COLS) % 11 + 0.25
    g[2, 3] = g[4, 6] = g[0, 0] = np.nan
    g[6, 7:] = np.nan
    g[3, :4] = 5.25
    return g


def _kernel(method: str, d: float) -> float:
    ad = abs(d)
    if method == "bilinear":
        return max(1 - ad, 0.0)
    if method == "cubic":
        a = -0.5
        if ad <= 1:
            return (a + 2) * ad**3 - (a + 3) * ad**2 + 1
        return a * ad**3 - 5 * a * ad**2 + 8 * a * ad - 4 * a if ad < 2 else 0.0
    if method == "cubic_spline":
        if ad < 1:
            return 2 / 3 - ad**2 + ad**3 / 2
        return (2 - ad) ** 3 / 6 if ad < 2 else 0.0
    if ad == 0:
        return 1.0
    return (math.sin(math.pi * d) / (math.pi * d)) * (math.sin(math.pi * d / 3) / (math.pi * d / 3)) if ad < 3 else 0.0


TAPS = {"bilinear": (0, 1), "cubic": (-1, 2), "cubic_spline": (-1, 2), "lanczos": (-2, 3)}


def _valid(g, i, j) -> bool:
    return 0 <= i < COLS and 0 <= j < ROWS and not np.isnan(g[j, i])


def _brute(g: np.ndarray, method: str) -> dict:
    """Target cell -> value by gathering the taps of each target cell."""
    out = {}
    for Y in range(TROWS):
        for X in range(TCOLS):
            u, v = FACTOR * X + FACTOR / 2, FACTOR * Y + FACTOR / 2
            if method == "nearest":
                i, j = math.floor(u), math.floor(v)
                if _valid(g, i, j):
                    out[(X, Y)] = g[j, i]
            elif method in ("average", "mode"):
                members = [
                    g[j, i] for j in range(ROWS) for i in range(COLS)
                    if u - FACTOR / 2 <= i + 0.5 < u + FACTOR / 2 and v - FACTOR / 2 <= j + 0.5 < v + FACTOR / 2
                    and not np.isnan(g[j, i])
                ]
                if members:
                    if method == "average":
                        out[(X, Y)] = float(np.mean(members))
                    else:
                        vals, counts = np.unique(members, return_counts=True)
                        out[(X, Y)] = float(vals[counts == counts.max()].min())
            else:
                lo, hi = TAPS[method]
                s, t = u - 0.5, v - 0.5
                if not _valid(g, math.floor(u), math.floor(v)):
                    continue
                sw = swv = 0.0
                for j in range(math.floor(t) + lo, math.floor(t) + hi + 1):
                    for i in range(math.floor(s) + lo, math.floor(s) + hi + 1):
                        if _valid(g, i, j):
                            w = _kernel(method, s - i) * _kernel(method, t - j)
                            sw += w
                            swv += w * g[j, i]
                if sw != 0:
                    out[(X, Y)] = swv / sw
    return out


@pytest.mark.parametrize("side", [2, 4, 16])
@pytest.mark.parametrize("method", ["nearest", "bilinear", "cubic", "cubic_spline", "lanczos", "average", "mode"])
def test_tiles_match_gather(spark, method, side):
    """Whatever the tile size, also where taps lie in neighbouring tiles."""
    g = _grid()
    across, down = math.ceil(COLS / side), math.ceil(ROWS / side)
    padded = np.full((down * side, across * side), np.nan)
    padded[:ROWS, :COLS] = g
    day = dt.datetime(2012, 1, 1, 12)
    tiles = [
        ("a", 0, day, c, r, [None if np.isnan(v) else float(v) for v in padded[r * side:(r + 1) * side, c * side:(c + 1) * side].ravel()])
        for r in range(down) for c in range(across)
    ]
    current = spark.createDataFrame(tiles, "layer string, zoom int, ts timestamp_ntz, tile_col int, tile_row int, cells array<double>")
    layers = spark.createDataFrame(
        [("a", 0, "EPSG:3857", "float64", None, 0.0, 0.0, 1.0, 1.0, side, across, down)],
        "layer string, zoom int, crs string, cell_type string, nodata double, x0 double, y0 double, cell_width double, "
        "cell_height double, tile_size int, layout_cols int, layout_rows int",
    )
    got = {(r["x"], r["y"]): r["value"] for r in resample_layer(current, layers, method, FACTOR).collect()}
    want = _brute(g, method)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9), k
