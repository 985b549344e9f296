"""Point queries: the value under a lon/lat point in every stored day of its layer.

A point is projected once, turned into a tile key and an element index, and joined to
the current tiles on the tile key. Only the element under the point is read from each
tile, so a point costs one array lookup per matching tile row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfall.functions.geo import mercator_x, mercator_y, month_start, usable_lonlat
from gridfall.operators.tiles import LAYER_ID, layer_meta


def project_points(points: DataFrame) -> DataFrame:
    """``point_id, px, py, usable``: Web Mercator metres of every usable point."""
    usable = usable_lonlat(F.col("lon"), F.col("lat"))
    return points.select(
        "point_id",
        F.when(usable, mercator_x(F.col("lon"))).alias("px"),
        F.when(usable, mercator_y(F.col("lat"))).alias("py"),
        usable.alias("usable"),
    )


def point_cells(points: DataFrame, layers: DataFrame) -> DataFrame:
    """Usable points matched to their layer (exact name, zoom 0) and located on its grid.

    Columns ``point_id, layer, zoom, x, y, tile_col, tile_row, idx``; points off the
    layout are dropped. Cells own their west and north edges.
    """
    proj = project_points(points).where("usable").join(points.select("point_id", "layer"), "point_id")
    meta = layer_meta(layers).where(F.col("zoom") == 0)
    t = F.col("tile_size")
    located = proj.join(meta, "layer").select(
        "point_id", "layer", "zoom", "tile_size",
        F.floor((F.col("px") - F.col("x0")) / F.col("cell_width")).alias("x"),
        F.floor((F.col("y0") - F.col("py")) / F.col("cell_height")).alias("y"),
        (F.col("layout_cols") * t).alias("_w"),
        (F.col("layout_rows") * t).alias("_h"),
    )
    on_grid = located.where(
        (F.col("x") >= 0) & (F.col("x") < F.col("_w")) & (F.col("y") >= 0) & (F.col("y") < F.col("_h"))
    )
    return on_grid.select(
        "point_id", "layer", "zoom", "x", "y",
        F.floor(F.col("x") / t).cast("int").alias("tile_col"),
        F.floor(F.col("y") / t).cast("int").alias("tile_row"),
        ((F.col("y") % t) * t + F.col("x") % t).cast("int").alias("idx"),
    )


def where_contains(current: DataFrame, located: DataFrame) -> DataFrame:
    """Every (point, ts) for which a current tile holds the point's cell."""
    tiles = current.select("layer", "zoom", "ts", "tile_col", "tile_row")
    pts = located.select("point_id", "layer", "zoom", "tile_col", "tile_row")
    return tiles.join(pts, [*LAYER_ID, "tile_col", "tile_row"]).select(
        "point_id", "layer", "zoom", "ts", "tile_col", "tile_row"
    )


def sample_points(current: DataFrame, located: DataFrame) -> DataFrame:
    """``point_id, layer, zoom, ts, x, y, value``: the element under each point in every
    current tile that contains it (NULL where that day's cell is NoData)."""
    joined = current.select("layer", "zoom", "ts", "tile_col", "tile_row", "cells").join(
        located, [*LAYER_ID, "tile_col", "tile_row"]
    )
    return joined.select(
        "point_id", "layer", "zoom", "ts", "x", "y", F.get(F.col("cells"), F.col("idx")).alias("value")
    )


def point_series(samples: DataFrame) -> DataFrame:
    return samples.select("point_id", "layer", "zoom", "ts", "value").orderBy("point_id", "layer", "zoom", "ts")


def point_monthly(samples: DataFrame) -> DataFrame:
    """Monthly max, count and mean of each point's non-NULL values (NoData days skipped)."""
    return samples.groupBy("point_id", "layer", "zoom", month_start(F.col("ts")).alias("month")).agg(
        F.max("value").alias("max_value"),
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
    )


def point_monthly_max(samples: DataFrame) -> DataFrame:
    return point_monthly(samples).select("point_id", "layer", "zoom", "month", "max_value").orderBy(
        "point_id", "layer", "zoom", "month"
    )


def point_monthly_mean(samples: DataFrame) -> DataFrame:
    return point_monthly(samples).select("point_id", "layer", "zoom", "month", "n_values", "mean_value").orderBy(
        "point_id", "layer", "zoom", "month"
    )
