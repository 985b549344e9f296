"""The tile log, the current layer and per-tile operators.

``rain_tiles`` is an append-only log of tile writes: retries repeat rows, rewrites
supersede older versions of a key and a few rows are broken. Every layer query reads
the *current* tiles resolved here, so this module is the base of the whole engine.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfall.functions import arrow
from gridfall.functions.geo import day_index, month_start, space_time_zkey
from gridfall.session import ship_package

TILE_KEY = ["layer", "zoom", "ts", "tile_col", "tile_row"]
LAYER_ID = ["layer", "zoom"]
TILE_COLUMNS = TILE_KEY + ["cells", "written_at"]

#: Layer attributes that tile operators need beside the key.
META_COLUMNS = [
    "layer", "zoom", "crs", "cell_type", "nodata", "x0", "y0", "cell_width", "cell_height",
    "tile_size", "layout_cols", "layout_rows",
]


def layer_meta(layers: DataFrame) -> DataFrame:
    """The layer attributes used by tile operators."""
    return layers.select(*META_COLUMNS)


def classify_tile_log(tiles: DataFrame, layers: DataFrame) -> DataFrame:
    """Tag each log row ``valid``: its layer id exists exactly, its key is on the layout
    and its cells hold exactly ``tile_size^2`` elements."""
    meta = layer_meta(layers).select(
        "layer", "zoom", F.col("tile_size").alias("_ts"),
        F.col("layout_cols").alias("_lc"), F.col("layout_rows").alias("_lr"),
    )
    joined = tiles.join(meta, LAYER_ID, "left")
    valid = (
        F.col("_ts").isNotNull()
        & F.col("tile_col").between(F.lit(0), F.col("_lc") - 1)
        & F.col("tile_row").between(F.lit(0), F.col("_lr") - 1)
        & F.col("cells").isNotNull()
        & (F.size("cells") == F.col("_ts") * F.col("_ts"))
    )
    return joined.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_ts", "_lc", "_lr")


def normalize_nodata(cells: Column, nodata: Column) -> Column:
    """NaN and the layer's sentinel become NULL; every other element keeps its place."""
    return F.transform(
        cells, lambda v: F.when(F.isnan(v) | (v == nodata), F.lit(None).cast("double")).otherwise(v)
    )


def resolve_latest(valid_rows: DataFrame) -> DataFrame:
    """Keep the latest write of each tile key; drop keys whose latest writes disagree.

    One hash-partitioned aggregation that carries the cells once. Ties are judged by a
    64-bit hash of the cells and of where they are NULL: the latest writes' largest and
    smallest hash agree when those rows are identical, so exact repeats count once and
    conflicting ties drop the key.
    """
    digest = F.xxhash64("cells", F.transform("cells", lambda v: v.isNull())).alias("h")
    neg_time = (-F.unix_micros(F.col("written_at"))).alias("t")
    agg = valid_rows.groupBy(*TILE_KEY).agg(
        F.max(F.struct(F.col("written_at").alias("t"), F.col("cells").alias("c"))).alias("hi"),
        F.max(F.struct(F.col("written_at").alias("t"), digest)).alias("most"),
        F.min(F.struct(neg_time, digest)).alias("least"),
    )
    return agg.where(F.col("most.h") == F.col("least.h")).select(
        *TILE_KEY, F.col("hi.c").alias("cells"), F.col("hi.t").alias("written_at")
    )


def merge_tile_rewrites(tiles: DataFrame, layers: DataFrame) -> DataFrame:
    """The current layer: valid rows only, the latest write per key, NoData as NULL.

    Columns ``layer, zoom, ts, tile_col, tile_row, cells, written_at``.
    """
    tagged = classify_tile_log(tiles.select(*TILE_COLUMNS), layers)
    latest = resolve_latest(tagged.where("valid").drop("valid"))
    nodata = layer_meta(layers).select("layer", "zoom", "nodata")
    return latest.join(nodata, LAYER_ID).select(
        *TILE_KEY, normalize_nodata(F.col("cells"), F.col("nodata")).alias("cells"), "written_at"
    )


def tile_log_quarantine(tiles: DataFrame, layers: DataFrame) -> DataFrame:
    """Log rows that can never be current (unknown layer id, off-layout key, bad cells),
    unchanged."""
    cols = tiles.columns
    return classify_tile_log(tiles, layers).where(~F.col("valid")).select(*cols)


def tile_log_report(tiles: DataFrame, layers: DataFrame) -> dict[str, int]:
    """Counts of the log resolution: tiles kept, versions superseded by a later write,
    exact repeats, quarantined rows and keys dropped because their latest writes disagree.

    Two aggregations whose results are single rows; the per-version step hashes the cells
    so the shuffle carries 8 bytes instead of the array.
    """
    tagged = classify_tile_log(tiles.select(*TILE_COLUMNS), layers)
    versions = (
        tagged.where("valid")
        .groupBy(*TILE_KEY, "written_at", F.xxhash64("cells").alias("h"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = (
        versions.withColumn("latest", F.max("written_at").over(Window.partitionBy(*TILE_KEY)))
        .groupBy(*TILE_KEY)
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sum(F.when(F.col("written_at") == F.col("latest"), 1).otherwise(0)).alias("at_latest"),
        )
    )
    kept = per_key.agg(
        F.sum(F.col("rows") - F.col("versions")).alias("repeated"),
        F.sum(F.when(F.col("at_latest") == 1, F.col("versions") - 1).otherwise(F.col("versions"))).alias("superseded"),
        F.sum(F.when(F.col("at_latest") == 1, 1).otherwise(0)).alias("kept"),
        F.sum(F.when(F.col("at_latest") > 1, 1).otherwise(0)).alias("conflicting_keys"),
    ).first()
    quarantined = tagged.where(~F.col("valid")).count()
    report = {k: int(kept[k] or 0) for k in ("kept", "superseded", "repeated", "conflicting_keys")}
    report["quarantined"] = int(quarantined)
    return report


def with_meta(current: DataFrame, layers: DataFrame) -> DataFrame:
    """Current tiles joined (broadcast) with their layer's attributes."""
    meta = layer_meta(layers)
    return current.join(meta, LAYER_ID)


def data_cells(current: DataFrame, layers: DataFrame) -> DataFrame:
    """One row per valid cell: ``layer, zoom, ts, x, y, value`` in global grid coordinates."""
    t = F.col("tile_size")
    exploded = with_meta(current, layers).select(
        "layer", "zoom", "ts", "tile_col", "tile_row", "tile_size", F.posexplode("cells").alias("i", "value")
    )
    return exploded.where(F.col("value").isNotNull()).select(
        "layer", "zoom", "ts",
        (F.col("tile_col").cast("long") * t + F.col("i") % t).alias("x"),
        (F.col("tile_row").cast("long") * t + F.floor(F.col("i") / t)).cast("long").alias("y"),
        "value",
    )


#: Value ranges of the integer cell types a tile can be converted to.
INTEGER_RANGES = {
    "uint8": (0, 255),
    "uint16": (0, 65535),
    "int16": (-32768, 32767),
    "uint32": (0, 4294967295),
    "int32": (-2147483648, 2147483647),
}
CELL_TYPES = tuple(INTEGER_RANGES) + ("float64",)


def convert_cells(cells: Column, target: str) -> Column:
    """Convert cell values to ``target``: integers truncate toward zero and leave the
    type's range as NULL; ``float64`` keeps values. Results stay doubles."""
    if target == "float64":
        return cells
    if target not in INTEGER_RANGES:
        raise ValueError(f"unknown cell type {target!r}; expected one of {CELL_TYPES}")
    lo, hi = INTEGER_RANGES[target]

    def conv(v: Column) -> Column:
        t = F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("double")
        return F.when(t.between(float(lo), float(hi)), t)

    return F.transform(cells, conv)


def convert_cell_type(current: DataFrame, target: str = "uint16") -> DataFrame:
    return current.select(*TILE_KEY, convert_cells(F.col("cells"), target).alias("cells"))


def tile_anomalies(current: DataFrame) -> DataFrame:
    """Each valid element minus the mean of its tile's valid elements (NULL stays NULL).

    The mean is repeated beside the elements, so that it is taken once for each tile and not
    once for each element.
    """
    valid = F.filter("cells", lambda v: v.isNotNull())
    mean = F.try_divide(F.aggregate(valid, F.lit(0.0), lambda acc, v: acc + v), F.size(valid))
    means = F.array_repeat(mean, F.size("cells"))
    return current.select(*TILE_KEY, F.zip_with("cells", means, lambda v, m: v - m).alias("cells"))


def map_tiles(current: DataFrame, fn=tile_anomalies) -> DataFrame:
    """Apply a caller's whole-tile function ``fn(frame) -> frame`` (key columns plus new
    ``cells``) to the current tiles. Functions written with Spark's array functions stay
    on the JVM; for NumPy code see :func:`map_tiles_arrow`."""
    return fn(current.select(*TILE_KEY, "cells"))


def map_tiles_arrow(current: DataFrame, fn) -> DataFrame:
    """Run ``fn(key: dict, cells: numpy.ndarray) -> numpy.ndarray`` over tiles in Arrow
    batches on the executors (NaN in the array stands for NoData)."""
    ship_package(current.sparkSession)
    frame = current.select(*TILE_KEY, "cells")

    def run(batches):
        for batch in batches:
            keys = batch.select(TILE_KEY).to_pylist()
            tiles = arrow.numpy_rows(batch.column("cells"))
            yield from arrow.row_batches(batch, TILE_KEY, ["cells"], ((n, fn(keys[n], cells)) for n, cells in enumerate(tiles)))

    return frame.mapInArrow(run, frame.schema)


def fold_tiles(tiles: DataFrame, keys: list[str], order: str, add: Callable, finish: Callable = lambda state: [state],
               names: tuple[str, ...] = ("cells",)) -> DataFrame:
    """One row for each of ``keys``, folded from the cells of its tiles in ascending ``order``.

    ``add(state, cells)`` takes the next tile into the state (None at first), and
    ``finish(state)`` gives the arrays of the columns ``names``. Sorted rows pass by one at a
    time, so any number may share a key.
    """
    ship_package(tiles.sparkSession)
    ordered = tiles.repartition(*keys).sortWithinPartitions(*keys, order).select(*keys, "cells")
    types = ", ".join(f"`{k}` {ordered.schema[k].dataType.simpleString()}" for k in keys)

    def build(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        columns = [pa.array([key[i] for key, _ in done], schema.field(k).type) for i, k in enumerate(keys)]
        arrays = zip(*[finish(state) for _, state in done])
        return pa.RecordBatch.from_arrays(columns + [arrow.cells_array(list(a)) for a in arrays], names=[*keys, *names])

    def run(batches):
        done, size = [], 0
        for batch in batches:
            found = zip(*[batch.column(k).to_pylist() for k in keys])
            for key, cells in zip(found, arrow.each_row(batch.column("cells"))):
                if done and done[-1][0] == key:
                    done[-1] = (key, add(done[-1][1], cells))
                    continue
                if size >= arrow.BATCH_CELLS:
                    yield build(done, batch.schema)
                    done, size = [], 0
                done.append((key, add(None, cells)))
                size += len(cells) * len(names)
        if done:
            yield build(done, batch.schema)

    return ordered.mapInArrow(run, f"{types}, " + ", ".join(f"{n} array<double>" for n in names))


def first_values(tiles: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One tile for each of ``keys``: every cell takes its first value that is not NULL, in
    ascending ``order``."""
    return fold_tiles(tiles, keys, order, lambda held, cells: cells if held is None else np.where(np.isnan(held), cells, held))


def where_between(current: DataFrame, t0: str, t1: str) -> DataFrame:
    """Current tiles with ``t0 <= ts <= t1`` (zone-free timestamps, both inclusive)."""
    lo = F.lit(t0).cast("timestamp_ntz")
    hi = F.lit(t1).cast("timestamp_ntz")
    return current.where((F.col("ts") >= lo) & (F.col("ts") <= hi)).select(*TILE_KEY, "cells")


def month_start_day_index(current: DataFrame) -> DataFrame:
    return current.select(
        *TILE_KEY, month_start(F.col("ts")).alias("month"), day_index(F.col("ts")).alias("day_index")
    )


def key_to_extent(current: DataFrame, layers: DataFrame) -> DataFrame:
    """Map extent of each distinct current tile key (edge tiles keep full size)."""
    keys = current.select("layer", "zoom", "tile_col", "tile_row").distinct()
    m = keys.join(layer_meta(layers), LAYER_ID)
    w = F.col("tile_size") * F.col("cell_width")
    h = F.col("tile_size") * F.col("cell_height")
    xmin = F.col("x0") + F.col("tile_col") * w
    ymax = F.col("y0") - F.col("tile_row") * h
    return m.select(
        "layer", "zoom", "tile_col", "tile_row",
        xmin.alias("xmin"), (ymax - h).alias("ymin"), (xmin + w).alias("xmax"), ymax.alias("ymax"),
    )


def cluster_by_zorder(current: DataFrame) -> DataFrame:
    """Current tile keys with their space-time Z key, in ascending key order."""
    keyed = current.select(*TILE_KEY, space_time_zkey(F.col("tile_col"), F.col("tile_row"), F.col("ts")).alias("zkey"))
    return keyed.orderBy("zkey", "layer", "zoom")


def assemble_tiles(cells: DataFrame, keys: list[str], tiles: DataFrame) -> DataFrame:
    """Dense ``keys + [cells]`` tiles from sparse ``keys + [idx, value]`` cells.

    ``tiles`` (``keys + [tile_size]``) lists every tile to emit, valued or not. Each tile
    gets one NULL filler per position; the group's entries are sorted by position with
    real values ahead of fillers, and the first entry per position is kept. All of it is
    array functions over one sorted list per tile, linear in the tile's cells.
    """
    t = F.col("tile_size")
    fillers = tiles.select(
        *keys, F.explode(F.sequence(F.lit(0), t * t - 1)).alias("idx"),
        F.lit(1).alias("filler"), F.lit(None).cast("double").alias("value"),
    )
    valued = cells.select(*keys, F.col("idx").cast("int").alias("idx"), F.lit(0).alias("filler"), F.col("value").cast("double"))
    grouped = fillers.unionByName(valued).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("idx", "filler", "value"))).alias("e")
    )
    firsts = F.filter(F.col("e"), lambda s, k: (k == 0) | (F.col("e")[k - 1]["idx"] != s["idx"]))
    return grouped.select(*keys, F.transform(firsts, lambda s: s["value"]).alias("cells"))
