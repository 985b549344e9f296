"""Whole workflows from raw files to stored results.

* :func:`ingest_rain_layer` - dated Web Mercator rainfall files to a tiled space-time
  layer per run, with attributes.
* :func:`landsat_mask_ndvi` - satellite band files to masked two-band GeoTIFFs, NDVI
  statistics and coloured PNGs per scene.
* :func:`warp_rain_files_mercator` - raw lon/lat rainfall files to deflate Web Mercator
  GeoTIFFs (object-store layout).
* :func:`warp_rain_files_sequence` - raw files warped and stored as ``(basename,
  GeoTIFF bytes)`` SequenceFile records (cluster file-system layout).

Bad inputs are quarantined with a reason, never fatal; outputs have deterministic
names, so a rerun replaces rather than duplicates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.functions.geo import space_time_zkey
from gridfall.functions.projections import PROJECTIONS
from gridfall.operators import imagery as I
from gridfall.operators import layout as L
from gridfall.operators import tiles as T
from gridfall.operators import warp as W
from gridfall.operators.reproject import warp_bands
from gridfall.plans.file_queries import MERCATOR_PREFIX, RAW_PREFIX, band_files, rain_files
from gridfall.session import job_dir
from gridfall.sources import files as FS
from gridfall.sources import sinks
from gridfall.sources.catalog import BLOCK_BITS

#: Tile side and cell conversion of each ingest mode.
INGEST_MODES = {"local": (512, None), "object_store": (1024, "uint16"), "table": (512, "uint16")}


def run_scenes(checked: DataFrame) -> DataFrame:
    """The ``ok`` scenes of :func:`files.checked_scenes` with the run each belongs to."""
    return checked.where("status = 'ok'").withColumn("run", L.run_of(F.col("path"), MERCATOR_PREFIX))


def write_run_layers(tiles: DataFrame, layout: DataFrame, out: str) -> None:
    """Tiles partitioned by run and year, Z-ordered within files; one attribute record per
    run beside them. Everything under ``out`` that an earlier run wrote is replaced."""
    keyed = tiles.select(
        "run", "ts", "tile_col", "tile_row", "cells", F.year("ts").alias("year"),
        space_time_zkey(F.col("tile_col"), F.col("tile_row"), F.col("ts")).alias("zkey"),
    )
    (keyed.repartition("run", "year", F.shiftright("zkey", BLOCK_BITS)).sortWithinPartitions("run", "year", "zkey").drop("zkey")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("run", "year").parquet(f"{out}/tiles"))
    stored = tiles.sparkSession.read.schema("ts timestamp_ntz, tile_col int, tile_row int, run string, year int").parquet(f"{out}/tiles")
    bounds = stored.groupBy("run").agg(
        F.count(F.lit(1)).alias("n_tiles"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
        F.min("tile_col").alias("col_min"), F.max("tile_col").alias("col_max"),
        F.min("tile_row").alias("row_min"), F.max("tile_row").alias("row_max"),
    )
    attrs = layout.join(bounds, "run", "left").withColumn("crs", F.lit("EPSG:3857"))
    attrs.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("run").json(f"{out}/attributes")


def ingest_rain_layer(spark: SparkSession, data_dir: str, mode: str = "local", out_dir: str | None = None) -> DataFrame:
    """Whole ingest: quarantine, header metadata, layout, tiling, optional uint16
    conversion, then tiles and attributes written per run; returns the stored tiles."""
    if mode not in INGEST_MODES:
        raise ValueError(f"mode must be one of {sorted(INGEST_MODES)}")
    out = out_dir or job_dir(spark, f"ingest-{mode}", data_dir)
    tile_size, convert = INGEST_MODES[mode]
    files = FS.under_prefix(rain_files(spark, data_dir), MERCATOR_PREFIX)
    # Decoded once: the quarantine, the layouts and the tiles all read the stored scenes.
    FS.checked_scenes(files).write.mode("overwrite").parquet(f"{out}/scenes")
    checked = spark.read.parquet(f"{out}/scenes")
    rejected = checked.where("status != 'ok'").select("path", "status", "ts", "error")
    rejected.join(files.select("path", "content"), "path").write.mode("overwrite").parquet(f"{out}/quarantine")
    scenes = run_scenes(checked)
    layout = L.floating_layout(L.collect_metadata(scenes, MERCATOR_PREFIX), tile_size)
    tiles = W.tile_to_layout(scenes, layout)
    if convert:
        tiles = tiles.withColumn("cells", T.convert_cells(F.col("cells"), convert))
    write_run_layers(tiles, layout, out)
    stored = spark.read.schema(
        "ts timestamp_ntz, tile_col int, tile_row int, cells array<double>, run string, year int"
    ).parquet(f"{out}/tiles")
    return stored.select("run", "ts", "tile_col", "tile_row", "cells")


def landsat_mask_ndvi(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per stacked scene: counts, mean NDVI, and the paths of its masked two-band GeoTIFF
    and NDVI PNG. Scenes that do not stack are quarantined with the reason."""
    out = out_dir or job_dir(spark, "landsat", data_dir)
    bands = FS.read_band_files(band_files(spark, data_dir))
    I.stack_quarantine(bands).write.mode("overwrite").parquet(f"{out}/quarantine")
    stacked = I.stack_bands(bands)
    masked = I.mask_clouds(stacked)
    geo = stacked.select("scene_id", "crs", "xmin", "ymax", "cols", "rows", "cell_width", "cell_height").join(masked, "scene_id")
    scenes = geo.select(
        "scene_id", "crs", "xmin", "ymax", "cols", "rows", "cell_width", "cell_height",
        F.lit("uint16").alias("cell_type"), F.lit(0.0).alias("nodata"), F.array("red", "nir").alias("bands"),
    )
    tifs = sinks.encode_geotiffs(scenes, ["scene_id"]).withColumn(
        "target", F.concat(F.lit(f"{out}/masked/"), F.col("scene_id"), F.lit("_masked.tif"))
    )
    tif_manifest = sinks.write_files(tifs, "target", "tiff", ["scene_id"]).select("scene_id", F.col("path").alias("masked_path"))
    nd = I.ndvi(masked)
    colored = I.classify_colors(nd).join(stacked.select("scene_id", "cols", "rows"), "scene_id")
    pngs = I.render_png(colored, ["scene_id"], F.col("cols"), F.col("rows")).withColumn(
        "target", F.concat(F.lit(f"{out}/png/"), F.col("scene_id"), F.lit(".png"))
    )
    png_manifest = sinks.write_files(pngs, "target", "png", ["scene_id"]).select("scene_id", F.col("path").alias("png_path"))
    report = (
        stacked.select("scene_id", (F.col("cols") * F.col("rows")).cast("long").alias("n_cells"))
        .join(masked.select("scene_id", "n_masked"), "scene_id")
        .join(nd.select("scene_id", "n_valid", "mean_ndvi"), "scene_id")
        .join(tif_manifest, "scene_id").join(png_manifest, "scene_id")
    )
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def _set_aside(scenes: DataFrame, usable: Column, reason: str | Column, files: DataFrame, out: str) -> DataFrame:
    """Store the files whose scene didn't decode (``error``) or isn't ``usable``, with their bytes
    and the reason; return the other scenes."""
    why = F.coalesce("error", F.when(~F.coalesce(usable, F.lit(False)), reason if isinstance(reason, Column) else F.lit(reason)))
    rejected = scenes.select("path", why.alias("reason")).where("reason IS NOT NULL")
    rejected.join(files.select("path", "content"), "path").write.mode("overwrite").parquet(f"{out}/quarantine")
    return scenes.where(why.isNull())


def warp_rain_files_mercator(spark: SparkSession, data_dir: str, prefix: str = RAW_PREFIX, ext: str = ".tif",
                             data_name: str = "", out_dir: str | None = None) -> DataFrame:
    """Warp dated lon/lat files under ``prefix`` to deflate Web Mercator GeoTIFFs that keep
    the source's tags and NoData; returns one row per written file.

    Each file is decoded once. Those that can't be dated, decoded or placed on the Web
    Mercator map are stored under ``<out>/quarantine`` with the reason."""
    out = out_dir or job_dir(spark, f"warp-{data_name}" if data_name else "warp", data_dir)
    files = FS.under_prefix(rain_files(spark, data_dir), prefix)
    FS.checked_scenes(files, ext).write.mode("overwrite").parquet(f"{out}/scenes")
    checked = spark.read.parquet(f"{out}/scenes")
    grids = W.target_grid(W.clip_world_bounds(checked.where("status = 'ok'")))
    placed = checked.join(grids.select("path", F.lit(True).alias("placed")), "path", "left")
    failed = F.when(F.col("status") != "ok", F.concat_ws(": ", "status", "error"))
    scenes = _set_aside(placed.withColumn("error", failed), F.col("placed"), "not a lon/lat raster within the map", files, out)
    names = FS.output_name(scenes.select("path"), data_name).select("path", "out_name")
    warped = W.reproject(scenes, grids).join(scenes.select("path", "ts", "tags", "nodata", "cell_type"), "path").join(names, "path")
    n_valid = F.size(F.filter(F.element_at("bands", 1), lambda v: v.isNotNull())).cast("long")
    encoded = sinks.encode_geotiffs(
        warped.withColumns({"n_valid": n_valid, "cell_width": F.col("cell_size"), "cell_height": F.col("cell_size"), "crs": F.lit("EPSG:3857")}),
        ["path", "ts", "out_name", "cols", "rows", "n_valid"],
    )
    target = encoded.select(
        F.col("path").alias("source_path"), "ts", "out_name", "cols", "rows", "n_valid",
        F.concat(F.lit(f"{out}/files/"), F.col("out_name")).alias("target"), "tiff",
    )
    manifest = sinks.write_files(target, "target", "tiff", ["source_path", "ts", "out_name", "cols", "rows", "n_valid"])
    manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    written = spark.read.parquet(f"{out}/manifest")
    written.agg(F.count("*").alias("files_written"), F.sum("n_bytes").alias("bytes_written")).write.mode("overwrite").json(f"{out}/report")
    return written.select("source_path", "ts", "out_name", "cols", "rows", "n_valid")


def warp_rain_files_sequence(spark: SparkSession, data_dir: str, prefix: str = RAW_PREFIX, ext: str = ".tif",
                             dst_crs: str = "EPSG:5070", method: str = "nearest", no_data_value: float | None = None,
                             partitions: int = 250, out_dir: str | None = None) -> DataFrame:
    """Warp all bands of raw files, dated or not, to ``dst_crs`` by any sampling method and store
    ``(basename, GeoTIFF bytes)`` records in a SequenceFile.

    Files are spread over ``partitions`` tasks before they are decoded, once. Those that don't
    decode, whose coordinate system is unknown, or that have no place in the target system are
    stored with the reason. A rerun
    writes the records to a new folder, as Hadoop replaces none; ``records`` names it."""
    out = out_dir or job_dir(spark, f"warp-sequence-{dst_crs.replace(':', '')}-{method}", data_dir)
    files = FS.filter_extension(FS.under_prefix(rain_files(spark, data_dir), prefix), ext)
    spread = files.select("path", "content").repartition(partitions, "path")
    FS.decode_scenes(spread, nodata_override=no_data_value).write.mode("overwrite").parquet(f"{out}/scenes")
    decoded = spark.read.parquet(f"{out}/scenes")
    warp_bands(decoded, dst_crs, method).write.mode("overwrite").parquet(f"{out}/warped")
    placed = spark.read.parquet(f"{out}/warped").where("bands IS NOT NULL")
    reason = F.when(F.col("crs").isin(list(PROJECTIONS)), "no place in the target system").otherwise("unknown coordinate system")
    told = decoded.join(placed.select("path", F.lit(True).alias("placed")), "path", "left")
    scenes = _set_aside(told, F.col("placed"), reason, files, out)
    warped = placed.withColumns({"cell_width": F.col("cell_size"), "cell_height": F.col("cell_size")})
    encoded = sinks.encode_geotiffs(warped.join(scenes.select("path", "tags", "nodata", "cell_type"), "path"), ["path"])
    encoded.select("path", FS.basename(F.col("path")).alias("key"), "tiff").write.mode("overwrite").parquet(f"{out}/encoded")
    stored = spark.read.parquet(f"{out}/encoded")
    records = f"{out}/records-{uuid.uuid4().hex}"
    stored.select("key", "tiff").rdd.map(lambda r: (r[0], bytearray(r[1]))).saveAsSequenceFile(records)
    return stored.select("path", "key", F.length("tiff").cast("long").alias("n_bytes"), F.lit(records).alias("records"))


def warp_multiband_scenes(spark: SparkSession, data_dir: str, dst_crs: str = "EPSG:5070", sampling_method: str = "nearest",
                          out_dir: str | None = None) -> DataFrame:
    """Warp the cloud-masked red and near-infrared bands of each satellite scene to ``dst_crs``.

    Each scene is written as one deflate GeoTIFF with all its bands under ``<out>/files``.
    Scenes that don't stack, or have no place in the target system, are stored with the reason
    under ``<out>/quarantine``."""
    out = out_dir or job_dir(spark, "warp-scenes", data_dir)
    FS.read_band_files(band_files(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/bands")  # decoded once
    bands = spark.read.parquet(f"{out}/bands")
    stacked = I.stack_bands(bands)
    scenes = stacked.select(
        "scene_id", "crs", "xmin", (F.col("ymax") - F.col("rows") * F.col("cell_height")).alias("ymin"),
        (F.col("xmin") + F.col("cols") * F.col("cell_width")).alias("xmax"), "ymax", "cols", "rows",
        F.array(I.mask_band(F.col("red"), F.col("qa")), I.mask_band(F.col("nir"), F.col("qa"))).alias("bands"),
    )
    warp_bands(scenes, dst_crs, sampling_method, "scene_id").write.mode("overwrite").parquet(f"{out}/warped")
    warped = spark.read.parquet(f"{out}/warped")
    nowhere = warped.where("bands IS NULL").select("scene_id", F.lit("no place in the target system").alias("reason"))
    I.stack_quarantine(bands).unionByName(nowhere).write.mode("overwrite").parquet(f"{out}/quarantine")
    placed = warped.where("bands IS NOT NULL")
    rasters = placed.withColumns({"cell_width": F.col("cell_size"), "cell_height": F.col("cell_size"), "cell_type": F.lit("float64"), "nodata": F.lit(None).cast("double")})
    target = F.concat(F.lit(f"{out}/files/"), F.col("scene_id"), F.lit(".tif"))
    manifest = sinks.write_files(sinks.encode_geotiffs(rasters, ["scene_id"]).withColumn("target", target), "target", "tiff", ["scene_id"])
    manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    return placed
