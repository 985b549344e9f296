"""Yearly rainfall extremes of every cell: wettest day and five days, longest dry and wet spell."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfall.operators.tiles import fold_tiles, layer_meta

#: Measures in the order of the stored bands, with their types as columns.
MEASURES = {"n_days": "bigint", "wet_days": "bigint", "max_day": "double", "max_5_days": "double", "dry_spell": "int", "wet_spell": "int"}
YEAR_TILE = ["layer", "zoom", "year", "tile_col", "tile_row"]


class YearOfCells:
    """Measures of one tile's cells while the dates of a year pass by.

    ``dates`` are the days of the year that have data, ascending. Tiles exist only where it
    rained, so cells have 0 mm on those of them that have no tile.
    """

    def __init__(self, dates: np.ndarray, wet_mm: float):
        self.dates, self.wet_mm, self.at = dates.astype(int), wet_mm, 0
        self.day = self.today = self.last = None

    def add(self, day: int, cells: np.ndarray) -> None:
        """Take the next tile; of several on one date each cell's greatest value counts."""
        if day == self.day:
            self.today = np.fmax(self.today, cells)
            return
        if self.day is None:
            self.none = np.zeros(len(cells))
            self.n_days, self.wet_days, self.dry, self.wet, self.dry_spell, self.wet_spell = np.zeros((6, len(cells)))
            self.max_day, self.max_5_days = np.full((2, len(cells)), np.nan)
        self._pass_until(day)
        self.day, self.today = day, cells

    def _pass_until(self, day: float) -> None:
        while self.at < len(self.dates) and self.dates[self.at] < day:
            date = self.dates[self.at]
            self._end_day(date, self.today if date == self.day else self.none)
            self.at += 1

    def _end_day(self, date: int, cells: np.ndarray) -> None:
        if self.last is None or date != self.last + 1:
            self.dry, self.wet, self.recent = self.none, self.none, []
        self.last, known, wet = date, ~np.isnan(cells), cells >= self.wet_mm
        self.n_days, self.wet_days, self.max_day = self.n_days + known, self.wet_days + wet, np.fmax(self.max_day, cells)
        self.dry, self.wet = np.where(known & ~wet, self.dry + 1, 0), np.where(wet, self.wet + 1, 0)
        self.dry_spell, self.wet_spell = np.maximum(self.dry_spell, self.dry), np.maximum(self.wet_spell, self.wet)
        self.recent = [*self.recent[-4:], cells]
        if len(self.recent) == 5:
            self.max_5_days = np.fmax(self.max_5_days, np.sum(self.recent, axis=0))

    def finish(self) -> list[np.ndarray]:
        self._pass_until(np.inf)
        return [getattr(self, name) for name in MEASURES]


def yearly_extremes(current: DataFrame, wet_mm: float = 1.0) -> DataFrame:
    """One row for each tile position and year of the current tiles, with an array for each of :data:`MEASURES`.

    A day is wet from ``wet_mm`` on. Cells without a value end spells, and so do dates without
    any tile of the layer; spells and sums stay within the year. Each tile is shuffled once and
    folded into its year in order of days, so a task holds about five tiles of one position.
    """
    tiles = current.select("layer", "zoom", F.year("ts").alias("year"), "tile_col", "tile_row", F.dayofyear("ts").alias("day"), "cells")
    dates = tiles.groupBy("layer", "zoom", "year").agg(F.array_sort(F.collect_set(F.col("day").cast("double"))).alias("cells"))
    first = tiles.select(*YEAR_TILE).distinct().join(dates, ["layer", "zoom", "year"]).select(*YEAR_TILE, F.lit(0).alias("day"), "cells")
    # The year's dates come first; each tile then starts with its own.
    dated = first.unionByName(tiles.withColumn("cells", F.concat(F.array(F.col("day").cast("double")), "cells")))

    def add(year: YearOfCells | None, row: np.ndarray) -> YearOfCells:
        if year is None:
            return YearOfCells(row, wet_mm)
        year.add(int(row[0]), row[1:])
        return year

    return fold_tiles(dated, YEAR_TILE, "day", add, YearOfCells.finish, tuple(MEASURES))


def extreme_cells(years: DataFrame, layers: DataFrame) -> DataFrame:
    """One row for each cell and year of :func:`yearly_extremes`, at its place ``x, y`` in the layer's grid."""
    size = F.col("tile_size")
    cells = years.join(layer_meta(layers).select("layer", "zoom", "tile_size"), ["layer", "zoom"]).select(
        "layer", "zoom", "year", "tile_col", "tile_row", "tile_size", F.posexplode(F.arrays_zip(*MEASURES)).alias("i", "cell"))
    return cells.select(
        "layer", "zoom", "year", (F.col("tile_col").cast("long") * size + F.col("i") % size).alias("x"),
        (F.col("tile_row").cast("long") * size + F.floor(F.col("i") / size)).cast("long").alias("y"),
        *[F.col("cell")[name].cast(kind).alias(name) for name, kind in MEASURES.items()],
    )
