"""Monthly composites that take in new tile writes without reading a month's other days.

Beside each monthly tile lie its sums: for every cell the number of valid days and the sum of
their values. A rewritten tile's old cells are subtracted and its new ones added. Sums are pairs
of doubles, which hold the rounding error of each other, so that subtracting what was once added
leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfall.functions import arrow
from gridfall.functions.geo import month_start
from gridfall.operators.tiles import TILE_KEY, fold_tiles, merge_tile_rewrites
from gridfall.session import ship_package

MONTH_KEY = ["layer", "zoom", "month", "tile_col", "tile_row"]
#: Days with a tile (one number), then for each cell its valid days and the two parts of their sum.
SUMS = ("days", "n", "high", "low")


def _plus(a: np.ndarray, b: np.ndarray, sign: int = 1) -> np.ndarray:
    """Add (or subtract) the rows (n, high, low) of ``b``."""
    high = a[1] + sign * b[1]
    part = high - a[1]
    low = (a[1] - (high - part)) + (sign * b[1] - part) + a[2] + sign * b[2]
    total = high + low
    return np.stack([a[0] + sign * b[0], total, low - (total - high)])


def _one_day(cells: np.ndarray) -> np.ndarray:
    valid = ~np.isnan(cells)
    return np.stack([valid, np.where(valid, cells, 0.0), np.zeros(len(cells))])


def monthly_sums(tiles: DataFrame, cells: str = "cells") -> DataFrame:
    """The sums of every month and tile key that has a tile (``MONTH_KEY`` and ``SUMS``)."""

    def add(held: tuple | None, day: np.ndarray) -> tuple:
        return (1, _one_day(day)) if held is None else (held[0] + 1, _plus(held[1], _one_day(day)))

    dated = tiles.where(F.col(cells).isNotNull()).select(*TILE_KEY, F.col(cells).alias("cells")).withColumn("month", month_start(F.col("ts")))
    return fold_tiles(dated, MONTH_KEY, "ts", add, lambda held: [np.array([float(held[0])]), *held[1]], SUMS)


def means(sums: DataFrame) -> DataFrame:
    """Composite tiles from their sums: each cell's mean, NULL without a valid day."""
    cells = F.transform(F.arrays_zip("n", "high", "low"), lambda c: F.when(c["n"] > 0, (c["high"] + c["low"]) / c["n"]))
    return sums.select(*MONTH_KEY, cells.alias("cells"))


def changed_tiles(log: DataFrame, layers: DataFrame, since: str) -> DataFrame:
    """Tiles that writes after ``since`` changed: their key, ``old_cells`` and ``new_cells``.

    Only keys that were written again are resolved. NULL cells mean that there is no current
    tile; repeated writes and equal cells give no row."""
    late = F.col("written_at") > F.lit(since).cast("timestamp")
    written = log.join(log.where(late).select(*TILE_KEY).distinct(), TILE_KEY, "left_semi")
    old = merge_tile_rewrites(written.where(~late), layers).select(*TILE_KEY, F.col("cells").alias("old_cells"))
    new = merge_tile_rewrites(written, layers).select(*TILE_KEY, F.col("cells").alias("new_cells"))
    return old.join(new, TILE_KEY, "full").where(~F.col("old_cells").eqNullSafe(F.col("new_cells")))


def updated_sums(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """The months and tile keys of ``changes`` with their number of changed tiles, the composite
    before and after (``old_cells``, ``new_cells``) and the new sums.

    A composite without any tile is NULL as a whole; its sums have no days."""
    ship_package(sums.sparkSession)
    counted = changes.groupBy("layer", "zoom", month_start(F.col("ts")).alias("month"), "tile_col", "tile_row").agg(F.count("*").alias("n_changed"))
    named = lambda df, name: df.select(*MONTH_KEY, *[F.col(c).alias(f"{name}_{c}") for c in SUMS])
    joined = counted
    for name, part in (("old", sums), ("gone", monthly_sums(changes, "old_cells")), ("more", monthly_sums(changes, "new_cells"))):
        joined = joined.join(named(part, name), MONTH_KEY, "left")

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = {name: [arrow.numpy_rows(batch.column(f"{name}_{c}")) for c in SUMS] for name in ("old", "gone", "more")}
            found: dict[str, list] = {c: [] for c in ("old_cells", "new_cells", *SUMS)}
            for row in range(len(batch)):
                held = {name: (int(p[0][row][0]), np.stack([x[row] for x in p[1:]])) for name, p in parts.items() if len(p[0][row])}
                days, total = held.get("old", (0, None))
                found["old_cells"].append(_mean(total) if days else None)
                for name, sign in (("gone", -1), ("more", 1)):
                    if name in held:
                        days += sign * held[name][0]
                        total = _plus(np.zeros_like(held[name][1]) if total is None else total, held[name][1], sign)
                found["new_cells"].append(_mean(total) if days else None)
                for c, values in zip(SUMS, (np.array([float(days)]), *total)):
                    found[c].append(values)
            keys = [batch.column(c) for c in (*MONTH_KEY, "n_changed")]
            yield pa.RecordBatch.from_arrays([*keys, *[arrow.cells_array(v) for v in found.values()]], [*MONTH_KEY, "n_changed", *found])

    types = ", ".join(f"`{c}` {joined.schema[c].dataType.simpleString()}" for c in (*MONTH_KEY, "n_changed"))
    return joined.mapInArrow(update, types + "".join(f", {c} array<double>" for c in ("old_cells", "new_cells", *SUMS)))


def _mean(total: np.ndarray) -> np.ndarray:
    return np.where(total[0] > 0, (total[1] + total[2]) / np.maximum(total[0], 1), np.nan)
