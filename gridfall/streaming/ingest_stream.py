"""Rainfall layers kept up to date while raster files arrive.

Each micro-batch decodes its files once, sets the bad ones aside and cuts the others into
tiles, which join a log partitioned by run, month and batch. Only the months that the batch
touches are merged again from the log, by the same rule as a whole ingest: where files
overlap, the first value in path order wins. So a late file changes tiles that exist
already instead of repeating them.

A batch that runs again after a crash overwrites its own partitions, and the offsets lie in
the stream's checkpoint: stopping at any point changes nothing in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall import tables
from gridfall.functions.geo import month_start
from gridfall.operators import layout as L
from gridfall.operators import warp as W
from gridfall.operators.tiles import first_values
from gridfall.plans.file_queries import MERCATOR_PREFIX, rain_files
from gridfall.plans.jobs import INGEST_MODES, run_scenes
from gridfall.session import job_root
from gridfall.sources import files as FS

TILE_COLUMNS = ["run", "ts", "tile_col", "tile_row", "cells"]
TILE_SCHEMA = "ts timestamp_ntz, tile_col int, tile_row int, cells array<double>, run string, month date"
LOG_SCHEMA = f"path string, {TILE_SCHEMA}, batch bigint"


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write ``rows`` in place of the partitions that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def _ingest_batch(files: DataFrame, batch: int, layout: DataFrame, root: str) -> None:
    spark = files.sparkSession
    checked = FS.checked_scenes(FS.under_prefix(files, MERCATOR_PREFIX))
    _replace(checked.withColumn("batch", F.lit(batch)), f"{root}/scenes", "batch", "status")
    scenes = spark.read.schema(checked.schema.add("batch", "long")).parquet(f"{root}/scenes").where(F.col("batch") == batch)
    tiles = W.cut_scenes(run_scenes(scenes), layout)
    dated = tiles.withColumns({"month": month_start(F.col("ts")), "batch": F.lit(batch)})
    _replace(dated.repartition("run", "month"), f"{root}/log", "run", "month", "batch")  # one file a month
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")
    touched = log.where(F.col("batch") == batch).select("run", "month").distinct()
    months = log.join(touched, ["run", "month"], "left_semi")
    merged = first_values(months, ["run", "month", "ts", "tile_col", "tile_row"], "path")
    _replace(merged.repartition("run", "month"), f"{root}/tiles", "run", "month")


def run_ingest_stream(spark: SparkSession, files_dir: str, layout: DataFrame, root: str,
                      files_glob: str = "rain_files.parquet", max_files: int | None = 1) -> DataFrame:
    """Ingest every listing now under ``files_dir`` and return all tiles under ``root``.

    ``layout`` fixes the tile grid of each run. Calling this again with the same ``root``
    goes on where the last call stopped. Files set aside are the rows of ``root/scenes``
    with a status other than ``ok``."""
    stream = tables.stream(spark, files_dir, files_glob, max_files)
    query = (
        stream.writeStream.foreachBatch(lambda files, batch: _ingest_batch(files, batch, layout, root))
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(TILE_SCHEMA).parquet(f"{root}/tiles").select(*TILE_COLUMNS)


def run_layouts(files: DataFrame, tile_size: int) -> DataFrame:
    """The floating layout of every run among ``files``, from the headers of the good ones."""
    headers = run_scenes(FS.checked_scenes(FS.under_prefix(files, MERCATOR_PREFIX)))
    return L.floating_layout(L.collect_metadata(headers, MERCATOR_PREFIX), tile_size)


def stream_ingest_rain_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The rainfall files of ``data_dir`` as a stream into one tiled layer for each run, kept
    under ``root``. The layouts are measured on the first call and stay as they are."""
    root = root or job_root(spark, "ingest-stream", data_dir)
    run_layouts(rain_files(spark, data_dir), INGEST_MODES["local"][0]).write.mode("ignore").parquet(f"{root}/layout.parquet")
    return run_ingest_stream(spark, data_dir, tables.load(spark, root, "layout"), root, max_files=None)
