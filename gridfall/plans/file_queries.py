"""Table-level queries over raw raster file listings (``rain_files``, ``band_files``).

The listing tables hold exactly what a ``binaryFile`` scan returns, so every function
here runs unchanged on ``sources.files.scan_files(spark, uri)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall import tables
from gridfall.operators import imagery as I
from gridfall.session import job_dir
from gridfall.sources import files as FS
from gridfall.sources import sinks

RAW_PREFIX = "file:/data/rain/raw/"
MERCATOR_PREFIX = "file:/data/rain/mercator/"


def rain_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "rain_files")


def band_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "band_files")


def scan_files(spark: SparkSession, data_dir: str, prefix: str = RAW_PREFIX) -> DataFrame:
    return FS.under_prefix(rain_files(spark, data_dir), prefix).select("path", "modificationTime", "length", "content")


def filter_extension(spark: SparkSession, data_dir: str, ext: str = FS.TIFF_EXT) -> DataFrame:
    return FS.filter_extension(rain_files(spark, data_dir).select("path", "length"), ext)


def date_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return FS.date_from_path(rain_files(spark, data_dir).select("path"))


def output_name(spark: SparkSession, data_dir: str, data_name: str = "") -> DataFrame:
    return FS.output_name(rain_files(spark, data_dir).select("path"), data_name)


def read_dated_scenes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dated rainfall scenes, decoded once. Files that give none are stored with the reason
    under ``<out>/quarantine``."""
    out = out_dir or job_dir(spark, "dated-scenes", data_dir)
    FS.checked_scenes(rain_files(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/scenes")
    checked = spark.read.parquet(f"{out}/scenes")
    checked.where("status != 'ok'").select("path", "status", "error").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked.where("status = 'ok'").select(*FS.SCENE_COLUMNS)


def read_multiband_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FS.read_multiband_scenes(band_files(spark, data_dir))


def read_band_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return FS.read_band_files(band_files(spark, data_dir)).select(
        "scene_id", "band", "path", "crs", "xmin", "ymax", "cols", "rows", "cells"
    )


def set_nodata(spark: SparkSession, data_dir: str, nodata_value: float = -9999.9) -> DataFrame:
    return FS.set_nodata(rain_files(spark, data_dir), nodata_value)


def profile_rain_dates(spark: SparkSession, data_dir: str, prefix: str = MERCATOR_PREFIX) -> DataFrame:
    return FS.profile_rain_dates(rain_files(spark, data_dir), prefix)


def quarantine_rain_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every listed file; files that are not ``ok`` are written with their bytes
    and reason to ``<out_dir>/quarantine`` (Parquet, replaced on rerun)."""
    files = rain_files(spark, data_dir)
    status = FS.quarantine_status(files)
    out_dir = out_dir or job_dir(spark, "rain-files", data_dir)
    bad = status.where(F.col("status") != "ok").join(files.select("path", "content"), "path")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return status.select("path", "status", "ts")


# ---- imagery ------------------------------------------------------------------------

def stack_bands(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stacked scenes; scenes that lack a band or have unequal grids are written with the
    reason to ``<out_dir>/stack_quarantine``."""
    bands = FS.read_band_files(band_files(spark, data_dir))
    out_dir = out_dir or job_dir(spark, "imagery", data_dir)
    I.stack_quarantine(bands).write.mode("overwrite").parquet(f"{out_dir}/stack_quarantine")
    return I.stack_bands(bands)


def _stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.stack_bands(FS.read_band_files(band_files(spark, data_dir))).drop("cell_width", "cell_height")


def mask_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.mask_clouds(_stacked(spark, data_dir))


def combine_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.band_difference(mask_clouds(spark, data_dir))


def ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.ndvi(mask_clouds(spark, data_dir))


def ramp_spec(spark: SparkSession, data_dir: str, ramp_id: str | None) -> str:
    """The colour-break spec named ``ramp_id`` in ``color_ramps``, or the default."""
    if ramp_id is None:
        return I.DEFAULT_BREAKS
    row = tables.load(spark, data_dir, "color_ramps").where(F.col("ramp_id") == ramp_id).select("spec").first()
    if row is None:
        raise KeyError(f"unknown colour ramp {ramp_id!r}")
    return row["spec"]


def classify_colors(spark: SparkSession, data_dir: str, ramp_id: str | None = None) -> DataFrame:
    return I.classify_colors(ndvi(spark, data_dir), ramp_spec(spark, data_dir, ramp_id))


def render_png_tiles(spark: SparkSession, data_dir: str, out_dir: str | None = None, ramp_id: str | None = None) -> DataFrame:
    """NDVI PNG per stacked scene, also written to ``<out_dir>/png/<scene_id>.png``."""
    stacked = _stacked(spark, data_dir)
    colored = I.classify_colors(I.ndvi(I.mask_clouds(stacked)), ramp_spec(spark, data_dir, ramp_id))
    sized = colored.join(stacked.select("scene_id", "cols", "rows"), "scene_id")
    pngs = I.render_png(sized, ["scene_id"], F.col("cols"), F.col("rows"))
    out_dir = out_dir or job_dir(spark, "imagery", data_dir)
    target = pngs.withColumn("path", F.concat(F.lit(f"{out_dir}/png/"), F.col("scene_id"), F.lit(".png")))
    sinks.write_files(target, "path", "png", ["scene_id"]).count()
    return pngs
