"""Monthly rasters cut out of a layer along the outlines of zones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfall.functions import arrow
from gridfall.operators.tiles import LAYER_ID, layer_meta
from gridfall.operators.zonal import ZONE_ID
from gridfall.session import ship_package

_BOX = ["left", "top", "cols", "rows", "tile_size"]


def _assemble(batches):
    """Put the pieces of each zone and month into the zone's box, one raster at a time."""
    for batch in batches:
        pieces = batch.column("pieces")
        offsets = pieces.offsets.to_numpy()
        cols, rows = (pieces.values.field(k).to_numpy() for k in ("tile_col", "tile_row"))
        places, values = (arrow.numpy_rows(pieces.values.field(k)) for k in ("idx", "vals"))

        def rasters():
            for n, box in enumerate(batch.select(_BOX).to_pylist()):
                raster, size = np.full((box["rows"], box["cols"]), np.nan), box["tile_size"]
                for i in range(offsets[n], offsets[n + 1]):
                    idx = places[i].astype(int)
                    raster[rows[i] * size + idx // size - box["top"], cols[i] * size + idx % size - box["left"]] = values[i]
                yield n, raster.ravel()

        yield from arrow.row_batches(batch, [*ZONE_ID, "month", *_BOX], ["cells"], rasters())


def clip_to_zones(months: DataFrame, masks: DataFrame, layers: DataFrame) -> DataFrame:
    """The part of each monthly tile layer that lies in each zone, as one raster a zone and month.

    ``months`` has ``layer, zoom, month, tile_col, tile_row, cells``; ``masks`` comes from
    :func:`gridfall.operators.zonal.zone_masks`. A raster is the smallest box that holds the
    zone's cells, the same in every month, and NULL outside the zone. Only values inside zones
    are shuffled. Returns ``zone_id, layer, zoom, month, crs, xmin, ymax, cell_width,
    cell_height, cols, rows, n_valid, cells``.
    """
    ship_package(months.sparkSession)
    sized = masks.join(layer_meta(layers).select("layer", "zoom", "tile_size"), LAYER_ID)
    size = F.col("tile_size")
    x = lambda i: F.col("tile_col") * size + i % size
    edges = sized.select(
        *ZONE_ID, "tile_size", F.array_min(F.transform("idx", x)).alias("left"), F.array_max(F.transform("idx", x)).alias("right"),
        (F.col("tile_row") * size + F.floor(F.array_min("idx") / size)).alias("top"), (F.col("tile_row") * size + F.floor(F.array_max("idx") / size)).alias("bottom"),
    )
    boxes = edges.groupBy(*ZONE_ID, "tile_size").agg(
        F.min("left").cast("int").alias("left"), F.min("top").cast("int").alias("top"),
        (F.max("right") - F.min("left") + 1).cast("int").alias("cols"), (F.max("bottom") - F.min("top") + 1).cast("int").alias("rows"),
    )
    inside = months.join(masks, [*LAYER_ID, "tile_col", "tile_row"]).select(
        *ZONE_ID, "month", F.struct("tile_col", "tile_row", "idx", F.transform("idx", lambda i: F.get("cells", i)).alias("vals")).alias("piece"))
    pieces = inside.groupBy(*ZONE_ID, "month").agg(F.collect_list("piece").alias("pieces")).join(boxes, ZONE_ID)
    rasters = pieces.select(*ZONE_ID, "month", *_BOX, "pieces").mapInArrow(
        _assemble, "zone_id bigint, layer string, zoom int, month date, left int, top int, cols int, rows int, tile_size int, cells array<double>")
    placed = rasters.join(layer_meta(layers).select("layer", "zoom", "crs", "x0", "y0", "cell_width", "cell_height"), LAYER_ID)
    return placed.select(
        *ZONE_ID, "month", "crs", (F.col("x0") + F.col("left") * F.col("cell_width")).alias("xmin"), (F.col("y0") - F.col("top") * F.col("cell_height")).alias("ymax"),
        "cell_width", "cell_height", "cols", "rows", F.size(F.array_compact("cells")).cast("long").alias("n_valid"), "cells",
    )
