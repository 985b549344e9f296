"""Table-level queries over a stored rainfall layer catalog.

Each function takes a session and the folder holding the catalog's Parquet tables
(``rain_tiles``, ``layers``, ``points``, ``zones``) and returns a DataFrame. They are
thin: loading, then the operators of :mod:`gridfall.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall import tables
from gridfall.functions.geo import month_start
from gridfall.operators import aggregates as A
from gridfall.operators import points as P
from gridfall.operators import resample as R
from gridfall.operators import stats as S
from gridfall.operators import tiles as T
from gridfall.operators import zonal as Z
from gridfall.session import job_dir
from gridfall.sources import zones as ZS


def current_tiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current tiles of every layer and the layers table."""
    layers = tables.load(spark, data_dir, "layers")
    tiles = tables.load(spark, data_dir, "rain_tiles")
    return T.merge_tile_rewrites(tiles, layers), layers


def merge_tile_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    current, _ = current_tiles(spark, data_dir)
    return current


def data_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    current, layers = current_tiles(spark, data_dir)
    return T.data_cells(current, layers)


def total_max(spark: SparkSession, data_dir: str) -> DataFrame:
    current, _ = current_tiles(spark, data_dir)
    return S.total_stats(current).select("layer", "zoom", "max_value")


def total_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    current, _ = current_tiles(spark, data_dir)
    return S.total_stats(current).select("layer", "zoom", "n_cells", "mean_value")


def approx_rain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    current, _ = current_tiles(spark, data_dir)
    return S.approx_quantiles(current)


def convert_cell_type(spark: SparkSession, data_dir: str, target: str = "uint16") -> DataFrame:
    current, _ = current_tiles(spark, data_dir)
    return T.convert_cell_type(current, target)


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    current, _ = current_tiles(spark, data_dir)
    return T.map_tiles(current)


def where_between(
    spark: SparkSession, data_dir: str,
    t0: str = "2012-01-01 00:00:00", t1: str = "2012-12-31 23:59:59.999999",
) -> DataFrame:
    current, _ = current_tiles(spark, data_dir)
    return T.where_between(current, t0, t1)


def month_start_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    current, _ = current_tiles(spark, data_dir)
    return T.month_start_day_index(current)


def key_to_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    current, layers = current_tiles(spark, data_dir)
    return T.key_to_extent(current, layers)


def cluster_by_zorder(spark: SparkSession, data_dir: str) -> DataFrame:
    current, _ = current_tiles(spark, data_dir)
    return T.cluster_by_zorder(current)


# ---- points -------------------------------------------------------------------------

def project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.project_points(tables.load(spark, data_dir, "points"))


def _located_points(spark: SparkSession, data_dir: str):
    current, layers = current_tiles(spark, data_dir)
    located = P.point_cells(tables.load(spark, data_dir, "points"), layers)
    return current, located


def sample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sample_points(*_located_points(spark, data_dir))


def where_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.where_contains(*_located_points(spark, data_dir))


def point_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.point_series(sample_points(spark, data_dir))


def point_series_for_range(
    spark: SparkSession, data_dir: str,
    t0: str = "2012-01-01 00:00:00", t1: str = "2012-12-31 23:59:59.999999", point_id: int | None = None,
) -> DataFrame:
    """Daily series of one point, or of all, from ``t0`` to ``t1`` (both inclusive).

    Tile writes of other days are left out before rewrites are resolved, so the scan and
    the merge see only the range."""
    layers = tables.load(spark, data_dir, "layers")
    inside = F.col("ts").between(F.lit(t0).cast("timestamp_ntz"), F.lit(t1).cast("timestamp_ntz"))
    current = T.merge_tile_rewrites(tables.load(spark, data_dir, "rain_tiles").where(inside), layers)
    points = tables.load(spark, data_dir, "points")
    if point_id is not None:
        points = points.where(F.col("point_id") == point_id)
    return P.point_series(P.sample_points(current, P.point_cells(points, layers)))


def point_monthly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.point_monthly_max(sample_points(spark, data_dir))


def point_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.point_monthly_mean(sample_points(spark, data_dir))


# ---- zones --------------------------------------------------------------------------

def read_zones(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every zone with its rings or the reason why it is rejected; the rejected ones are also
    stored under ``<out>/quarantine``."""
    zones = tables.load(spark, data_dir, "zones")
    parsed = ZS.read_zones(zones)
    rejected = parsed.where("NOT valid").select("zone_id", "reason").join(zones, "zone_id")
    rejected.write.mode("overwrite").parquet(f"{out_dir or job_dir(spark, 'zones', data_dir)}/quarantine")
    return parsed


def project_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return ZS.project_zones(ZS.read_zones(tables.load(spark, data_dir, "zones")))


def _zone_inputs(spark: SparkSession, data_dir: str):
    zones = tables.load(spark, data_dir, "zones")
    return zones, ZS.read_zones(zones), tables.load(spark, data_dir, "layers")


def cells_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.cells_in_zones(*_zone_inputs(spark, data_dir))


def _zone_values(spark: SparkSession, data_dir: str, current: DataFrame | None = None):
    zones, parsed, layers = _zone_inputs(spark, data_dir)
    if current is None:
        current, _ = current_tiles(spark, data_dir)
    masks = Z.zone_masks(Z.cells_in_zones(zones, parsed, layers), layers)
    return current, masks, layers


def where_intersects(spark: SparkSession, data_dir: str) -> DataFrame:
    zones, parsed, layers = _zone_inputs(spark, data_dir)
    current, _ = current_tiles(spark, data_dir)
    return Z.where_intersects(current, zones, parsed, layers)


def _monthly_zones(spark: SparkSession, data_dir: str, *names: str) -> tuple[DataFrame, DataFrame]:
    current, masks, layers = _zone_values(spark, data_dir)
    return Z.monthly_summaries(current, names), Z.zone_spans(masks, layers)


def zonal_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zonal_max(*_monthly_zones(spark, data_dir, "largest"))


def zonal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zonal_mean(*_monthly_zones(spark, data_dir, "days_before", "sum_before"))


def zonal_mean_for_year(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    current, masks, layers = _zone_values(spark, data_dir)
    return Z.zonal_mean_for_year(current, Z.zone_spans(masks, layers), year)


def zonal_summary_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    current, masks, _ = _zone_values(spark, data_dir)
    return Z.zonal_summary_by_key(Z.zone_tile_values(current, masks))


def monthly_composite(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    current, layers = current_tiles(spark, data_dir)
    return Z.monthly_composite(current, layers, strict)


def zonal_series_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zonal_series_max(*_monthly_zones(spark, data_dir, "means"))


def zonal_series_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zonal_series_mean(*_monthly_zones(spark, data_dir, "cells_before", "mean_before"))


def zonal_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zonal_series_quantiles(*_monthly_zones(spark, data_dir, "means"))


def zonal_rain_histogram(spark: SparkSession, data_dir: str, limits: tuple[float, ...] = A.RAIN_CLASSES) -> DataFrame:
    """How many daily values of each zone's cells fall into each class of rainfall, by month."""
    current, masks, _ = _zone_values(spark, data_dir)
    counts = A.aggregate_zones(Z.zone_tile_values(current, masks), A.histogram(limits), {"month": month_start(F.col("ts"))})
    counts = counts.withColumn("counts", F.transform("result", lambda n: n.cast("long")))
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda acc, n: acc + n)
    return counts.select(*Z.ZONE_ID, "month", total.alias("n_values"), "counts")


# ---- regridding ---------------------------------------------------------------------

def _resample(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    current, layers = current_tiles(spark, data_dir)
    return R.resample_layer(current, layers, method)


def resample_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resample(spark, data_dir, "nearest")


def resample_bilinear(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resample(spark, data_dir, "bilinear")


def resample_cubic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resample(spark, data_dir, "cubic")


def resample_cubic_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resample(spark, data_dir, "cubic_spline")


def resample_lanczos(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resample(spark, data_dir, "lanczos")


def resample_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resample(spark, data_dir, "average")


def resample_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resample(spark, data_dir, "mode")
