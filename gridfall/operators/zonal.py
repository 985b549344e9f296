"""Zonal statistics: which layout cells a polygon holds, and aggregates over them.

Polygon fill is a distributed scanline. Every polygon edge is exploded to the grid rows
whose cell-centre line it crosses; per (zone, row) the crossings are ranked from east to
west with a window, and by the even-odd rule the cells between the 1st and 2nd, 3rd and
4th, ... crossings are inside. Work grows with edges plus inside cells, never with
cells times edges, and no group is larger than the crossings of one zone on one row.

Zone cells are then folded into one index array per (zone, tile), the *zone mask*, and
joined to the tiles on the tile key. The zone test never depends on time, so it runs once per
zone and tile.

Statistics over time first fold each month's days of a tile into one row, with running sums
along the tile's rows. A zone's sum then costs two lookups for each run of its cells, and a
tile key that has many days meets the zones once a month.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfall.functions.geo import month_start, year_bounds
from gridfall.operators.tiles import LAYER_ID, assemble_tiles, fold_tiles, layer_meta
from gridfall.sources.zones import project_zones

ZONE_ID = ["zone_id", "layer", "zoom"]


def zones_on_layers(zones: DataFrame, parsed: DataFrame, layers: DataFrame) -> DataFrame:
    """Valid projected zones joined to the layer they are asked of (exact name, zoom 0)."""
    proj = project_zones(parsed).join(zones.select("zone_id", "layer"), "zone_id")
    meta = layer_meta(layers).where(F.col("zoom") == 0)
    return proj.join(meta, "layer")


def _edges(zl: DataFrame) -> DataFrame:
    ring = F.col("ring")
    rings = zl.select(*ZONE_ID, "x0", "y0", "cell_width", "cell_height", "tile_size",
                      "layout_cols", "layout_rows", F.explode("rings").alias("ring"))
    edges = rings.select(
        "*", F.explode(F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1)))).alias("i")
    ).where(F.size(ring) >= 2)
    a = F.element_at(ring, F.col("i"))
    b = F.element_at(ring, F.col("i") + 1)
    return edges.select(
        *ZONE_ID, "x0", "y0", "cell_width", "cell_height", "tile_size", "layout_cols", "layout_rows",
        F.element_at(a, 1).alias("ax"), F.element_at(a, 2).alias("ay"),
        F.element_at(b, 1).alias("bx"), F.element_at(b, 2).alias("by"),
    ).drop("ring")


def _crossings(edges: DataFrame) -> DataFrame:
    """One row per (edge, grid row) whose cell-centre line the edge crosses, with the
    crossing's x. An edge counts for a row when exactly one endpoint lies north of it."""
    ylo, yhi = F.least("ay", "by"), F.greatest("ay", "by")
    n_rows = F.col("layout_rows") * F.col("tile_size")
    r_first = F.greatest(F.floor((F.col("y0") - yhi) / F.col("cell_height") - 0.5) - 1, F.lit(0))
    r_last = F.least(F.floor((F.col("y0") - ylo) / F.col("cell_height") - 0.5) + 1, n_rows - 1)
    spans = edges.where(F.col("ay") != F.col("by")).select(
        "*", r_first.alias("_r0"), r_last.alias("_r1")
    ).where(F.col("_r0") <= F.col("_r1"))
    rows = spans.select("*", F.explode(F.sequence("_r0", "_r1")).alias("y"))
    cy = F.col("y0") - (F.col("y") + 0.5) * F.col("cell_height")
    crosses = (F.col("ay") > cy) != (F.col("by") > cy)
    xc = F.col("ax") + (cy - F.col("ay")) * (F.col("bx") - F.col("ax")) / (F.col("by") - F.col("ay"))
    return rows.where(crosses).select(
        *ZONE_ID, "x0", "cell_width", "tile_size", "layout_cols", "y", xc.alias("xc")
    )


def cells_in_zones(zones: DataFrame, parsed: DataFrame, layers: DataFrame) -> DataFrame:
    """``zone_id, layer, zoom, x, y``: layout cells whose centre lies inside each valid
    zone by the even-odd rule over all its rings (holes excluded)."""
    cr = _crossings(_edges(zones_on_layers(zones, parsed, layers)))
    w = Window.partitionBy(*ZONE_ID, "y").orderBy(F.col("xc").desc())
    ranked = cr.select("*", F.row_number().over(w).alias("k"), F.lead("xc").over(w).alias("west"))
    spans = ranked.where(F.col("k") % 2 == 1)
    n_cols = F.col("layout_cols") * F.col("tile_size")
    east, west = F.col("xc"), F.col("west")
    c_first = F.when(west.isNull(), F.lit(0)).otherwise(
        F.greatest(F.floor((west - F.col("x0")) / F.col("cell_width") - 0.5) - 1, F.lit(0))
    )
    c_last = F.least(F.floor((east - F.col("x0")) / F.col("cell_width") - 0.5) + 1, n_cols - 1)
    cols = spans.select("*", c_first.alias("_c0"), c_last.alias("_c1")).where(F.col("_c0") <= F.col("_c1"))
    cells = cols.select("*", F.explode(F.sequence("_c0", "_c1")).alias("x"))
    cx = F.col("x0") + (F.col("x") + 0.5) * F.col("cell_width")
    inside = (cx < east) & (west.isNull() | (cx >= west))
    return cells.where(inside).select(
        *ZONE_ID, F.col("x").cast("long").alias("x"), F.col("y").cast("long").alias("y")
    )


def zone_masks(zone_cells: DataFrame, layers: DataFrame) -> DataFrame:
    """``zone_id, layer, zoom, tile_col, tile_row, idx``: per zone and tile, the element
    indexes of the zone's cells (at most tile_size^2 per group)."""
    t = F.col("tile_size")
    keyed = zone_cells.join(layer_meta(layers).select("layer", "zoom", "tile_size"), LAYER_ID).select(
        *ZONE_ID,
        F.floor(F.col("x") / t).cast("int").alias("tile_col"),
        F.floor(F.col("y") / t).cast("int").alias("tile_row"),
        ((F.col("y") % t) * t + F.col("x") % t).cast("int").alias("i"),
    )
    return keyed.groupBy(*ZONE_ID, "tile_col", "tile_row").agg(F.sort_array(F.collect_list("i")).alias("idx"))


def zone_tile_values(current: DataFrame, masks: DataFrame) -> DataFrame:
    """Current tiles joined to zone masks on the tile key, reduced to the in-zone values.

    ``zone_id, layer, zoom, ts, tile_col, tile_row, idx, vals`` with ``vals[k]`` the
    element at ``idx[k]`` (NULL for NoData). The full cell array is dropped here.
    """
    joined = current.select("layer", "zoom", "ts", "tile_col", "tile_row", "cells").join(
        masks, [*LAYER_ID, "tile_col", "tile_row"]
    )
    return joined.select(
        *ZONE_ID, "ts", "tile_col", "tile_row", "idx",
        F.transform("idx", lambda i: F.get(F.col("cells"), i)).alias("vals"),
    )


def _summary(zv: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count, sum, min, max and mean of in-zone valid values per ``group_cols``.

    Each joined tile row is first reduced to (n, sum, min, max) of its in-zone values, so
    the shuffle carries four numbers per zone and tile-day, combined again map-side.
    """
    valid = F.filter("vals", lambda v: v.isNotNull())
    parts = zv.select(
        *group_cols,
        F.size(valid).cast("long").alias("n"),
        F.aggregate(valid, F.lit(0.0), lambda acc, v: acc + v).alias("s"),
        F.array_min(valid).alias("mn"),
        F.array_max(valid).alias("mx"),
    )
    return parts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_cells"),
        F.sum(F.when(F.col("n") > 0, F.col("s"))).alias("sum_value"),
        F.min("mn").alias("min_value"),
        F.max("mx").alias("max_value"),
    ).withColumn("mean_value", F.try_divide(F.col("sum_value"), F.col("n_cells")))


def zone_spans(masks: DataFrame, layers: DataFrame) -> DataFrame:
    """``masks`` as runs of cells within a tile's rows: ``spans`` of places (``first``, ``end``) in
    the running sums of :func:`monthly_summaries`, which have one more place a row than cells."""
    t, idx = F.col("tile_size"), F.col("idx")
    row = lambda i: F.floor(i / t).cast("int")
    firsts = F.filter(idx, lambda i, k: (k == 0) | (F.get(idx, k - 1) != i - 1) | (i % t == 0))
    lasts = F.filter(idx, lambda i, k: F.get(idx, k + 1).isNull() | (F.get(idx, k + 1) != i + 1) | (i % t == t - 1))
    sized = masks.join(layer_meta(layers).select("layer", "zoom", "tile_size"), LAYER_ID)
    places = F.arrays_zip(F.transform(firsts, lambda i: i + row(i)).alias("first"), F.transform(lasts, lambda i: i + row(i) + 1).alias("end"))
    return sized.select(*ZONE_ID, "tile_col", "tile_row", "idx", places.alias("spans"))


def _running(cells: np.ndarray) -> np.ndarray:
    """Sums of the cells before each place of a square tile's rows, the end of the row included."""
    side = math.isqrt(len(cells))
    sums = np.zeros((side, side + 1))
    np.cumsum(cells.reshape(side, side), axis=1, out=sums[:, 1:])
    return sums.ravel()


def _add_extreme_day(held: np.ndarray | None, cells: np.ndarray) -> np.ndarray:
    """Sums, valid days and the largest value of every cell."""
    valid = ~np.isnan(cells)
    day = np.stack([np.where(valid, cells, 0.0), valid, np.where(valid, cells, -np.inf)])
    return day if held is None else np.stack([held[0] + day[0], held[1] + day[1], np.maximum(held[2], day[2])])


#: What :func:`monthly_summaries` can tell of a month's tile.
SUMMARIES = ("largest", "means", "days_before", "sum_before", "cells_before", "mean_before")


def monthly_summaries(current: DataFrame, names: tuple[str, ...] = SUMMARIES) -> DataFrame:
    """What zonal statistics need of each month and tile key, as the arrays ``names``.

    ``largest`` and ``means`` hold each cell's largest value and mean. Running sums along the
    tile's rows tell the sum of any run of cells from two places: ``days_before`` and
    ``sum_before`` of all valid values, ``cells_before`` and ``mean_before`` of the means."""
    def finish(held: np.ndarray) -> list[np.ndarray]:
        total, n, largest = held
        mean = total / np.maximum(n, 1)
        found = {
            "largest": lambda: np.where(n > 0, largest, np.nan), "means": lambda: np.where(n > 0, mean, np.nan),
            "days_before": lambda: _running(n), "sum_before": lambda: _running(total),
            "cells_before": lambda: _running(n > 0), "mean_before": lambda: _running(mean),
        }
        return [found[name]() for name in names]

    dated = current.withColumn("month", month_start(F.col("ts")))
    return fold_tiles(dated, ["layer", "zoom", "month", "tile_col", "tile_row"], "ts", _add_extreme_day, finish, names)


def _in_zones(months: DataFrame, spans: DataFrame) -> DataFrame:
    return months.join(spans, [*LAYER_ID, "tile_col", "tile_row"])


def _between(running: str) -> Column:
    """The sum over a zone's cells in a tile: two lookups for each span."""
    return F.aggregate("spans", F.lit(0.0), lambda acc, s: acc + F.get(F.col(running), s["end"]) - F.get(F.col(running), s["first"]))


def _largest(values: str) -> Column:
    return F.array_max(F.transform("idx", lambda i: F.get(F.col(values), i)))


def _counted_mean(rows: DataFrame, keys: list[str], count: str, total: str) -> DataFrame:
    sums = rows.select(*keys, _between(count).alias("n"), _between(total).alias("s")).groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return sums.select(*keys, F.round("n").cast("long").alias("n_cells"), F.try_divide("s", "n").alias("mean_value"))


def zonal_max(months: DataFrame, spans: DataFrame) -> DataFrame:
    """Largest valid value of each zone, from :func:`monthly_summaries` and :func:`zone_spans`."""
    return _in_zones(months, spans).groupBy(*ZONE_ID).agg(F.max(_largest("largest")).alias("max_value"))


def zonal_mean(months: DataFrame, spans: DataFrame) -> DataFrame:
    return _counted_mean(_in_zones(months, spans), ZONE_ID, "days_before", "sum_before")


def zonal_mean_for_year(current: DataFrame, spans: DataFrame, year: int = 2012) -> DataFrame:
    start, end = year_bounds(year)
    in_year = current.where((F.col("ts") >= start) & (F.col("ts") < end))
    return zonal_mean(monthly_summaries(in_year, ("days_before", "sum_before")), spans).select(*ZONE_ID, F.lit(year).alias("year"), "n_cells", "mean_value")


def zonal_summary_by_key(zv: DataFrame, key=None, name: str = "year") -> DataFrame:
    """Aggregates of a zone's valid cells grouped by ``key``, a Column over
    ``layer, ts, tile_col, tile_row``; the calendar year by default."""
    key = F.year("ts") if key is None else key
    keyed = zv.withColumn(name, key)
    return _summary(keyed, [*ZONE_ID, name]).select(
        *ZONE_ID, name, "n_cells", "sum_value", "min_value", "max_value"
    )


def where_intersects(current: DataFrame, zones: DataFrame, parsed: DataFrame, layers: DataFrame) -> DataFrame:
    """Current tiles whose key lies in the key range of each zone's projected envelope."""
    zl = zones_on_layers(zones, parsed, layers)
    tw = F.col("tile_size") * F.col("cell_width")
    th = F.col("tile_size") * F.col("cell_height")
    rng = zl.select(
        *ZONE_ID,
        F.floor((F.col("xmin") - F.col("x0")) / tw).alias("c0"),
        F.floor((F.col("xmax") - F.col("x0")) / tw).alias("c1"),
        F.floor((F.col("y0") - F.col("ymax")) / th).alias("r0"),
        F.floor((F.col("y0") - F.col("ymin")) / th).alias("r1"),
        "layout_cols", "layout_rows",
    )
    clipped = rng.select(
        *ZONE_ID,
        F.greatest("c0", F.lit(0)).alias("c0"), F.least("c1", F.col("layout_cols") - 1).alias("c1"),
        F.greatest("r0", F.lit(0)).alias("r0"), F.least("r1", F.col("layout_rows") - 1).alias("r1"),
    ).where((F.col("c0") <= F.col("c1")) & (F.col("r0") <= F.col("r1")))
    keys = clipped.select(
        *ZONE_ID, F.explode(F.sequence(F.col("c0").cast("int"), F.col("c1").cast("int"))).alias("tile_col"), "r0", "r1",
    ).select(*ZONE_ID, "tile_col", F.explode(F.sequence(F.col("r0").cast("int"), F.col("r1").cast("int"))).alias("tile_row"))
    tiles = current.select("layer", "zoom", "ts", "tile_col", "tile_row")
    return tiles.join(keys, [*LAYER_ID, "tile_col", "tile_row"]).select(
        *ZONE_ID, "ts", "tile_col", "tile_row"
    )


def _add_day(held: np.ndarray | None, cells: np.ndarray) -> np.ndarray:
    """Sums, valid days and days of every cell."""
    valid = ~np.isnan(cells)
    day = np.stack([np.where(valid, cells, 0.0), valid, np.ones(len(cells))])
    return day if held is None else held + day


def monthly_tiles(current: DataFrame, strict: bool = False) -> DataFrame:
    """``layer, zoom, month, tile_col, tile_row, n_days, cells``: for every tile key with a
    tile in a month, each cell's number of valid days and the mean over them. With ``strict``
    a month with any NoData day is NULL. Whole tiles are shuffled, once."""
    def finish(held: np.ndarray) -> list[np.ndarray]:
        total, n, days = held
        known = n == days if strict else n > 0
        return [n, np.where(known, total / np.maximum(n, 1), np.nan)]

    dated = current.withColumn("month", month_start(F.col("ts")))
    return fold_tiles(dated, ["layer", "zoom", "month", "tile_col", "tile_row"], "ts", _add_day, finish, ("n_days", "cells"))


def _cell_rows(tiles: DataFrame, layers: DataFrame, *arrays: str) -> DataFrame:
    """``layer, zoom, month, x, y`` and the elements of ``arrays``: one row for each cell of monthly tiles."""
    t = F.col("tile_size")
    cells = tiles.join(layer_meta(layers).select("layer", "zoom", "tile_size"), LAYER_ID).select(
        "layer", "zoom", "month", "tile_col", "tile_row", "tile_size", F.posexplode(F.arrays_zip(*arrays)).alias("i", "c"),
    )
    return cells.select(
        "layer", "zoom", "month",
        (F.col("tile_col").cast("long") * t + F.col("i") % t).alias("x"),
        (F.col("tile_row").cast("long") * t + F.floor(F.col("i") / t)).cast("long").alias("y"),
        *[F.col(f"c.{name}").alias(name) for name in arrays],
    )


def monthly_cells(months: DataFrame, layers: DataFrame) -> DataFrame:
    """``layer, zoom, month, x, y, n_days, value``: the cells of :func:`monthly_tiles`."""
    return _cell_rows(months, layers, "n_days", "cells").withColumn("n_days", F.col("n_days").cast("long")).withColumnRenamed("cells", "value")


def monthly_composite(current: DataFrame, layers: DataFrame, strict: bool = False) -> DataFrame:
    """``layer, zoom, month, x, y, n_days, value``: per-cell mean of each month's valid
    values; with ``strict`` a month with any NoData day is NULL."""
    return monthly_cells(monthly_tiles(current, strict), layers)


def composite_tiles(composite: DataFrame, layers: DataFrame) -> DataFrame:
    """Monthly cells as a layer: one dense tile per month and tile key, NULL where
    the value is NULL or the cell was never stored."""
    t = F.col("tile_size")
    keyed = composite.join(layer_meta(layers).select("layer", "zoom", "tile_size"), LAYER_ID).select(
        "layer", "zoom", "month", "tile_size",
        F.floor(F.col("x") / t).cast("int").alias("tile_col"),
        F.floor(F.col("y") / t).cast("int").alias("tile_row"),
        ((F.col("y") % t) * t + F.col("x") % t).cast("int").alias("i"),
        "value",
    )
    keys = ["layer", "zoom", "month", "tile_col", "tile_row"]
    tiles = keyed.select(*keys, "tile_size").distinct()
    return assemble_tiles(keyed.select(*keys, F.col("i").alias("idx"), "value"), keys, tiles)


def zonal_series_max(months: DataFrame, spans: DataFrame) -> DataFrame:
    """Per zone and month, the largest of its cells' monthly means."""
    series = _in_zones(months, spans).groupBy(*ZONE_ID, "month").agg(F.max(_largest("means")).alias("max_value"))
    return series.orderBy(*ZONE_ID, "month")


def zonal_monthly_means(months: DataFrame, spans: DataFrame) -> DataFrame:
    """Per zone and month, the number of cells with a value and the mean of their monthly means."""
    return _counted_mean(_in_zones(months, spans), [*ZONE_ID, "month"], "cells_before", "mean_before")


def zonal_series_mean(months: DataFrame, spans: DataFrame) -> DataFrame:
    return zonal_monthly_means(months, spans).orderBy(*ZONE_ID, "month")


def zonal_series_quantiles(months: DataFrame, spans: DataFrame) -> DataFrame:
    """The mean series with the 10, 50 and 90 percent quantiles of the same cell values, from
    a sketch with a rank error below one percent."""
    cells = _in_zones(months, spans).select(*ZONE_ID, "month", F.explode(F.transform("idx", lambda i: F.get(F.col("means"), i))).alias("c"))
    series = cells.groupBy(*ZONE_ID, "month").agg(
        F.count("c").alias("n_cells"), F.avg("c").alias("mean_value"), F.percentile_approx("c", [0.1, 0.5, 0.9], 1000).alias("q")
    )
    quantiles = [F.get("q", F.lit(i)).alias(name) for i, name in enumerate(("q10", "q50", "q90"))]
    return series.select(*ZONE_ID, "month", "n_cells", "mean_value", *quantiles).orderBy(*ZONE_ID, "month")


def compare_with_normal(composite: DataFrame) -> DataFrame:
    """Each monthly cell value beside its normal: the mean of the cell's values in the same
    calendar month of all years that have one. ``ratio`` is NULL where the normal is 0.

    ``composite`` has rows of single cells (:func:`monthly_composite`) or, which moves far less
    data, whole tiles (:func:`monthly_tiles`). Tiles get the arrays ``n_years`` and ``normal``;
    :func:`compared_cells` makes the rows of their cells."""
    if "cells" in composite.columns:
        return _tiles_with_normal(composite)
    same_month = Window.partitionBy("layer", "zoom", "x", "y", F.month("month"))
    return _with_ratio(composite.where(F.col("value").isNotNull()).select(
        "layer", "zoom", "month", "x", "y", "value",
        F.count("value").over(same_month).alias("n_years"), F.avg("value").over(same_month).alias("normal"),
    ))


def _with_ratio(compared: DataFrame) -> DataFrame:
    return compared.withColumn("ratio", F.try_divide("value", "normal"))


def _add_year(held: np.ndarray | None, cells: np.ndarray) -> np.ndarray:
    """Sums and years with a value of every cell."""
    valid = ~np.isnan(cells)
    year = np.stack([np.where(valid, cells, 0.0), valid])
    return year if held is None else held + year


def _tiles_with_normal(months: DataFrame) -> DataFrame:
    def finish(held: np.ndarray) -> list[np.ndarray]:
        total, n = held
        return [n, np.where(n > 0, total / np.maximum(n, 1), np.nan)]

    keys = ["layer", "zoom", "calendar_month", "tile_col", "tile_row"]
    dated = months.select("layer", "zoom", "month", "tile_col", "tile_row", "cells", F.coalesce(F.month("month"), F.lit(0)).alias("calendar_month"))
    normals = fold_tiles(dated, keys, "month", _add_year, finish, ("n_years", "normal"))
    return dated.join(normals, keys).drop("calendar_month")


def compared_cells(compared: DataFrame, layers: DataFrame) -> DataFrame:
    """The cells with a value of tiles from :func:`compare_with_normal`, one row for each."""
    cells = _cell_rows(compared, layers, "cells", "n_years", "normal").withColumnRenamed("cells", "value")
    return _with_ratio(cells.where(F.col("value").isNotNull()).withColumn("n_years", F.col("n_years").cast("long")))


def ratio_tiles(compared: DataFrame) -> DataFrame:
    """The ratios to the normal as monthly tiles, for months in which any cell has a value."""
    ratios = F.zip_with("cells", "normal", lambda value, normal: F.try_divide(value, normal))
    return compared.where(F.exists("cells", lambda v: v.isNotNull())).select("layer", "zoom", "month", "tile_col", "tile_row", ratios.alias("cells"))
