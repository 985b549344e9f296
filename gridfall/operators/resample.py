"""Regridding a tiled layer onto a coarser or finer grid with the same north-west corner.

Each source tile sends every new tile the rectangle of cells that its samples can reach:
the tile's own area and a few cells around it. One shuffle brings these rectangles
together, at most a handful for each new tile, and the sampling itself runs on arrays
(:mod:`gridfall.functions.sampling`). No row stands for a single cell or tap.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfall.functions import arrow, sampling
from gridfall.operators.tiles import LAYER_ID, TILE_KEY, data_cells, layer_meta
from gridfall.session import ship_package

#: Source cells of the new tiles that are sampled together (8 bytes each, and a few copies).
STACK_CELLS = 100_000


def coarser_layers(layers: DataFrame, factor: float = 1.5) -> DataFrame:
    """The layers' attributes after regridding: cells ``factor`` times as wide and high, and
    just enough tiles for the new grid."""
    def tiles(count: str):
        return F.ceil(F.ceil(F.col(count) * F.col("tile_size") / F.lit(factor)) / F.col("tile_size")).cast("int")

    return layers.withColumns({
        "cell_width": F.col("cell_width") * factor, "cell_height": F.col("cell_height") * factor,
        "layout_cols": tiles("layout_cols"), "layout_rows": tiles("layout_rows"),
        "cell_type": F.lit("float64"), "nodata": F.lit(None).cast("double"),
    })


def _pieces(current: DataFrame, layers: DataFrame, factor: float, reach: int) -> DataFrame:
    """The rectangles of source cells that each new tile needs, one row for each."""
    size = F.col("tile_size")
    meta = layer_meta(layers).select(
        *LAYER_ID, "tile_size",
        *[F.ceil(F.col(f"layout_{axis}") * size / F.lit(factor)).alias(f"grid_{axis}") for axis in ("cols", "rows")],
    )
    pieces = current.select(*TILE_KEY, "cells").join(meta, LAYER_ID)
    step = size * F.lit(factor)
    for axis in ("col", "row"):
        first = F.col(f"tile_{axis}").cast("long") * size
        targets = F.sequence(
            F.greatest(F.floor((first - reach) / step) - 1, F.lit(0)),
            F.least(F.floor((first + size + reach) / step), F.floor((F.col(f"grid_{axis}s") - 1) / size)),
        )
        pieces = pieces.select("*", F.explode(targets).alias(f"new_{axis}"))
        start, end = F.floor(F.col(f"new_{axis}") * step) - reach, F.ceil((F.col(f"new_{axis}") + 1) * step) + reach
        pieces = pieces.withColumns({
            f"{axis}_from": F.greatest(first, start), f"{axis}_to": F.least(first + size, end),
        }).where(F.col(f"{axis}_from") < F.col(f"{axis}_to"))
    width = (F.col("col_to") - F.col("col_from")).cast("int")
    left = (F.col("col_from") - F.col("tile_col") * size).cast("int")
    rows = F.sequence(F.col("row_from") - F.col("tile_row") * size, F.col("row_to") - F.col("tile_row") * size - 1)
    part = F.flatten(F.transform(rows, lambda r: F.slice("cells", (r * size).cast("int") + left + 1, width)))
    # The part comes first: beside an output of the same name, its lambda would read the new tile_col.
    return pieces.withColumns({"part": part, "width": width}).select(
        *LAYER_ID, "ts", F.col("new_col").cast("int").alias("tile_col"), F.col("new_row").cast("int").alias("tile_row"),
        "tile_size", "grid_cols", "grid_rows", "col_from", "row_from", "width", "part",
    )


def _sampler(method: str, factor: float, reach: int):
    def corner(col: int, row: int, size: int) -> tuple[int, int]:
        return int(np.floor(col * size * factor)) - reach, int(np.floor(row * size * factor)) - reach

    def window(col: int, row: int, size: int, parts) -> np.ndarray:
        x0, y0 = corner(col, row, size)
        side = int(np.ceil(size * factor)) + 2 * reach + 1
        cells = np.full((side, side), np.nan)
        for x, y, width, part in parts:
            block = part.reshape(-1, width)
            cells[y - y0 : y - y0 + len(block), x - x0 : x - x0 + width] = block
        return cells

    def positions(col: int, row: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        x0, y0 = corner(col, row, size)
        centres = np.arange(size) + 0.5
        return (col * size + centres) * factor - x0, (row * size + centres) * factor - y0

    def new_tiles(keys, parts_of):
        """``(number, cells)`` of each new tile. Neighbours in the batch that are sampled at the same
        places of their windows, as all are where tiles start on whole cells, are sampled together."""
        places, same, waiting = None, None, []

        def sampled():
            if not waiting:
                return
            values = sampling.sample(np.stack([w for *_, w in waiting]), places[0][None, :], places[1][:, None], method, factor, factor)
            for (n, (col, row, size, grid_cols, grid_rows), _), cells in zip(waiting, values):
                cells[max(grid_rows - row * size, 0):] = np.nan
                cells[:, max(grid_cols - col * size, 0):] = np.nan
                if not np.isnan(cells).all():
                    yield n, cells.ravel()

        for n, key in enumerate(keys):
            here = positions(*key[:3])
            found = (here[0].tobytes(), here[1].tobytes())
            if found != same or len(waiting) * waiting[0][2].size >= STACK_CELLS:
                yield from sampled()
                places, same, waiting = here, found, []
            waiting.append((n, key, window(*key[:3], parts_of(n))))
        yield from sampled()

    def run(batches):
        for batch in batches:
            parts = batch.column("parts")
            fields = [parts.values.field(k).to_numpy().tolist() for k in ("col_from", "row_from", "width")]
            blocks = arrow.numpy_rows(parts.values.field("part"))
            offsets = parts.offsets.to_pylist()
            keys = zip(*[batch.column(k).to_pylist() for k in ("tile_col", "tile_row", "tile_size", "grid_cols", "grid_rows")])
            parts_of = lambda n: [(*(f[i] for f in fields), blocks[i]) for i in range(offsets[n], offsets[n + 1])]
            yield from arrow.row_batches(batch, TILE_KEY, ["cells"], new_tiles(keys, parts_of))

    return run


def resample_tiles(current: DataFrame, layers: DataFrame, method: str = "bilinear", factor: float = 1.5) -> DataFrame:
    """The current tiles regridded to cells ``factor`` times as wide and high, as tiles of the
    layout that :func:`coarser_layers` gives. Tiles without any value are left out."""
    if method not in sampling.METHODS:
        raise ValueError(f"unknown sampling method {method!r}; expected one of {sampling.METHODS}")
    ship_package(current.sparkSession)
    reach = sampling.halo(method)
    grouped = _pieces(current, layers, factor, reach).groupBy(*TILE_KEY, "tile_size", "grid_cols", "grid_rows").agg(
        F.collect_list(F.struct("col_from", "row_from", "width", "part")).alias("parts")
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in current.select(*TILE_KEY, "cells").schema)
    return grouped.mapInArrow(_sampler(method, factor, reach), schema)


def resample_layer(current: DataFrame, layers: DataFrame, method: str, factor: float = 1.5) -> DataFrame:
    """The regridded layer by cell: ``layer, zoom, ts, x, y, value`` where there is a value."""
    return data_cells(resample_tiles(current, layers, method, factor), layers)
