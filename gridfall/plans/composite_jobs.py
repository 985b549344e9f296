"""Stored monthly composites and their updates from a growing tile log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall import tables
from gridfall.operators import composites as M
from gridfall.operators.tiles import merge_tile_rewrites
from gridfall.session import job_dir
from gridfall.sources import catalog as C


def _publish(sums: DataFrame, layers: DataFrame, out: str, until: str) -> None:
    """Store the composite of ``sums`` as the catalog's next snapshot, named after its last write."""
    tiles = M.means(sums).withColumn("ts", F.col("month").cast("timestamp_ntz"))
    C.write_layer(tiles, layers, out, source=until, replace=True)


def _note_state(spark: SparkSession, out: str, until: str, folder: str) -> None:
    """Remember where the sums up to ``until`` lie. No Python worker is started for this one row."""
    state = spark.range(0, 1, 1, 1).select(F.lit(until).alias("until"), F.lit(folder).alias("folder"))
    state.write.mode("append").json(f"{out}/states")


def store_composite(log: DataFrame, layers: DataFrame, out: str, until: str) -> None:
    """Store the monthly composite of all tile writes up to ``until`` under ``out``."""
    spark = log.sparkSession
    current = merge_tile_rewrites(log.where(F.col("written_at") <= F.lit(until).cast("timestamp")), layers)
    folder = f"{out}/sums/{uuid.uuid4().hex}"
    M.monthly_sums(current).write.parquet(folder)
    _note_state(spark, out, until, folder)
    _publish(spark.read.parquet(folder), layers, out, until)


def update_composite(log: DataFrame, layers: DataFrame, out: str, since: str, until: str | None = None) -> DataFrame:
    """Bring the composite that :func:`store_composite` stored for ``since`` up to date.

    Takes in the tile writes after ``since``, up to ``until`` or to the last. Readers see the old
    composite until the new one is complete, and can still ask for it as an earlier snapshot.
    Returns one row for each month and tile that changed, with its cells before and after."""
    spark = log.sparkSession
    state = spark.read.json(f"{out}/states", schema="until string, folder string").where(F.col("until") == since).first()
    if state is None:
        raise KeyError(f"no composite of writes up to {since} is stored")
    if until is None:
        until = str(log.agg(F.max("written_at").cast("string")).first()[0] or since)
    log = log.where(F.col("written_at") <= F.lit(until).cast("timestamp"))
    sums, folder = spark.read.parquet(state.folder), f"{out}/sums/{uuid.uuid4().hex}"
    M.changed_tiles(log, layers, since).write.parquet(f"{folder}-tiles")
    M.updated_sums(sums, spark.read.parquet(f"{folder}-tiles")).write.parquet(f"{folder}-months")
    months = spark.read.parquet(f"{folder}-months")
    kept = sums.join(months.select(*M.MONTH_KEY), M.MONTH_KEY, "left_anti")
    kept.unionByName(months.where(F.col("days")[0] > 0).select(*M.MONTH_KEY, *M.SUMS)).write.parquet(folder)
    _note_state(spark, out, until, folder)
    _publish(spark.read.parquet(folder), layers, out, until)
    return months.select(*M.MONTH_KEY, "n_changed", "old_cells", "new_cells")


def update_monthly_composite(spark: SparkSession, data_dir: str, since: str = "2012-07-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Store the monthly composite as of ``since`` (UTC), then take in all later tile writes."""
    out = out_dir or job_dir(spark, "updated-composite", data_dir)
    log, layers = tables.load(spark, data_dir, "rain_tiles"), tables.load(spark, data_dir, "layers")
    since = f"{since}+00:00"
    store_composite(log, layers, out, since)
    return update_composite(log, layers, out, since)
