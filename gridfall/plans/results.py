"""JSON documents in the shape the query service returns, built with ``to_json``.

Summary: ``[{"model": LAYER, "data": {STAT: VALUE}}]``; series:
``[{"model": LAYER, "data": [{"time": T, STAT: VALUE}, ...]}]`` with months in
ascending order and NULL statistics written as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfall.plans import layer_queries as LQ

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _iso_month(month: Column) -> Column:
    return F.date_format(month.cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss.SSS")


def summary_documents(stats: DataFrame) -> DataFrame:
    """``layer, zoom, stat, body`` for rows ``layer, zoom, max_value, mean_value``."""
    pairs = stats.select(
        "layer", "zoom",
        F.explode(F.array(
            F.struct(F.lit("max").alias("stat"), F.col("max_value").alias("value")),
            F.struct(F.lit("mean").alias("stat"), F.col("mean_value").alias("value")),
        )).alias("p"),
    )
    doc = F.array(F.struct(F.col("layer").alias("model"), F.create_map(F.col("p.stat"), F.col("p.value")).alias("data")))
    return pairs.select("layer", "zoom", F.col("p.stat").alias("stat"), F.to_json(doc, JSON_OPTIONS).alias("body"))


def series_documents(series: DataFrame, id_cols: list[str], value_col: str, stat: str) -> DataFrame:
    """One document per series id from monthly rows (``month`` plus ``value_col``).

    A series holds one element per month of its data, so each group is bounded by the
    time span, not by the table size.
    """
    points = series.select(*id_cols, F.struct(F.col("month").alias("m"), F.col(value_col).alias("v")).alias("e"))
    grouped = points.groupBy(*id_cols).agg(F.sort_array(F.collect_list("e")).alias("es"))
    data = F.transform("es", lambda e: F.struct(_iso_month(e["m"]).alias("time"), e["v"].alias(stat)))
    doc = F.array(F.struct(F.col("layer").alias("model"), data.alias("data")))
    return grouped.select(*id_cols, F.to_json(doc, JSON_OPTIONS).alias("body"))


def summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridfall.operators import stats as S

    current, _ = LQ.current_tiles(spark, data_dir)
    return summary_documents(S.total_stats(current))


def series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_documents(LQ.zonal_series_mean(spark, data_dir), ["zone_id", "layer", "zoom"], "mean_value", "mean")


def point_series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_documents(LQ.point_monthly_mean(spark, data_dir), ["point_id", "layer", "zoom"], "mean_value", "mean")
