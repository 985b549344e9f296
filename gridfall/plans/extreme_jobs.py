"""Yearly extremes of the stored rainfall layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfall.operators.extremes import extreme_cells, yearly_extremes
from gridfall.plans.layer_queries import current_tiles
from gridfall.session import job_dir


def rain_extremes_by_year(spark: SparkSession, data_dir: str, wet_mm: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Wettest day and five days, longest dry and wet spell of each cell and year, for drought and flood maps.

    Also stored as a layer of yearly tiles under ``<out_dir>/years``, with one band a measure."""
    out = out_dir or job_dir(spark, "rain-extremes", data_dir)
    current, layers = current_tiles(spark, data_dir)
    current.select("layer", "zoom", "ts", "tile_col", "tile_row", "cells").write.parquet(f"{out}/current")  # read three times
    yearly_extremes(spark.read.parquet(f"{out}/current"), wet_mm).write.partitionBy("layer", "zoom", "year").parquet(f"{out}/years")
    years = spark.read.schema("tile_col int, tile_row int, n_days array<double>, wet_days array<double>, max_day array<double>, max_5_days array<double>, "
                              "dry_spell array<double>, wet_spell array<double>, layer string, zoom int, year int").parquet(f"{out}/years")
    return extreme_cells(years, layers)
