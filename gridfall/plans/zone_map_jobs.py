"""Rainfall maps of zones, as rasters for mapping tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.operators.zonal import monthly_tiles
from gridfall.operators.zone_maps import clip_to_zones
from gridfall.plans.layer_queries import _zone_values
from gridfall.session import job_dir
from gridfall.sources import sinks


def clip_layer_to_zones(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly mean rainfall of each zone, cut out of its layer.

    Each raster is also written as ``<out_dir>/files/<layer>/<zoom>/<zone>/<month>.tif``; a rerun
    into the same folder replaces the files."""
    out = out_dir or job_dir(spark, "zone-maps", data_dir)
    current, masks, layers = _zone_values(spark, data_dir)
    masks.write.mode("overwrite").parquet(f"{out}/masks")  # used for the boxes and for the cells
    clipped = clip_to_zones(monthly_tiles(current), spark.read.parquet(f"{out}/masks"), layers)
    clipped.write.mode("overwrite").parquet(f"{out}/rasters")
    rasters = spark.read.parquet(f"{out}/rasters")
    keys = ["zone_id", "layer", "zoom", "month"]
    named = rasters.withColumns({
        "cell_type": F.lit("float64"), "nodata": F.lit(None).cast("double"), "bands": F.array("cells"),
        "target": F.concat_ws("/", F.lit(f"{out}/files"), "layer", "zoom", "zone_id", F.concat(F.date_format("month", "yyyy-MM"), F.lit(".tif"))),
    })
    sinks.write_files(sinks.encode_geotiffs(named, [*keys, "target"]), "target", "tiff", keys).write.mode("overwrite").parquet(f"{out}/manifest")
    return rasters.select(*keys, "xmin", "ymax", "cols", "rows", "n_valid", "cells")
