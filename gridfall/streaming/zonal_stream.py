"""Monthly zonal mean series kept current while tile writes stream in.

Tile-log rows arrive through a Structured Streaming file source. Each micro-batch:

1. appends its rows to a log table under the run's folder, partitioned by month and
   batch id (a replayed batch overwrites its own partitions, so a restart after a
   crash never double-counts);
2. lists the ``(layer, zoom, month)`` groups the batch touches;
3. re-merges the log of just those months (partition pruning keeps the read to them),
   so a late rewrite replaces the earlier version of its tile key, and recomputes their
   zonal series;
4. overwrites only those months' partitions of the result table.

Offsets live in the stream's checkpoint, the merged state in the log table, so a stop
and restart at any point converges on the batch answer over the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall import tables
from gridfall.functions.geo import month_start
from gridfall.operators import tiles as T
from gridfall.operators import zonal as Z
from gridfall.session import shared_dir
from gridfall.sources import zones as ZS

SERIES_SCHEMA = (
    "zone_id bigint, n_cells bigint, mean_value double, layer string, zoom int, month date"
)
SERIES_COLUMNS = ["zone_id", "layer", "zoom", "month", "n_cells", "mean_value"]


def _update(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, layers: DataFrame, spans: DataFrame,
            log_schema) -> None:
    log_dir, out_dir = f"{root}/log", f"{root}/series"
    stamped = batch.withColumn("month", month_start(F.col("ts"))).withColumn("batch", F.lit(batch_id))
    (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month", "batch").parquet(log_dir))
    touched = stamped.select("layer", "zoom", "month").distinct()
    log = spark.read.schema(log_schema.add("month", "date").add("batch", "long")).parquet(log_dir)
    affected = log.join(touched, ["layer", "zoom", "month"], "left_semi").drop("month", "batch")
    current = T.merge_tile_rewrites(affected, layers)
    series = Z.zonal_monthly_means(Z.monthly_summaries(current, ("cells_before", "mean_before")), spans)
    (series.select("zone_id", "n_cells", "mean_value", "layer", "zoom", "month").repartition("layer", "zoom", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("layer", "zoom", "month").parquet(out_dir))


def run_zonal_series_stream(spark: SparkSession, tiles_dir: str, layers: DataFrame, zones: DataFrame, root: str,
                            tiles_glob: str = "rain_tiles.parquet", max_files: int | None = 1) -> DataFrame:
    """Process every tile-log file now under ``tiles_dir`` (files matching ``tiles_glob``)
    and return the result table. Calling it again with the same ``root`` resumes from
    the checkpoint and only processes new files."""
    masks = Z.zone_masks(Z.cells_in_zones(zones, ZS.read_zones(zones), layers), layers)
    spans = Z.zone_spans(masks, layers).cache()
    stream = tables.stream(spark, tiles_dir, tiles_glob, max_files)
    query = (
        stream.writeStream.foreachBatch(
            lambda b, i: _update(spark, b, i, root, layers, spans, _copy_schema(stream.schema))
        )
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spans.unpersist()
    return spark.read.schema(SERIES_SCHEMA).parquet(f"{root}/series").select(*SERIES_COLUMNS)


def _copy_schema(schema):
    """A fresh copy of a struct schema (``StructType.add`` mutates in place)."""
    from pyspark.sql.types import StructType

    return StructType.fromJson(schema.jsonValue())


def stream_zonal_series_mean(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The streaming zonal mean series over the catalog folder's tile log, zones and
    layers, kept under ``root`` (default: a new folder in the shared checkpoint
    directory)."""
    root = root or shared_dir(spark, "stream_zonal_series", uuid.uuid4().hex)
    layers = tables.load(spark, data_dir, "layers")
    zones = tables.load(spark, data_dir, "zones")
    out = run_zonal_series_stream(spark, data_dir, layers, zones, root, max_files=None)
    return out.orderBy("zone_id", "layer", "zoom", "month")
