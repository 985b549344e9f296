"""Whole-layer statistics over the current tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Percentiles reported by :func:`approx_quantiles`.
DEFAULT_QUANTILES = (0.5, 0.9, 0.99)
#: Sketch accuracy of ``percentile_approx``: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def total_stats(current: DataFrame) -> DataFrame:
    """``layer, zoom, max_value, n_cells, mean_value`` over all valid cells of each layer.

    The cell arrays are exploded inside the scan's code-generated stage and aggregated
    with partial (map-side) aggregation, so only one small row per layer and task is
    shuffled. A layer whose tiles hold no valid cell keeps its row with NULL statistics.
    """
    cells = current.select("layer", "zoom", F.explode("cells").alias("v"))
    return cells.groupBy("layer", "zoom").agg(
        F.max("v").alias("max_value"),
        F.count("v").alias("n_cells"),
        F.avg("v").alias("mean_value"),
    )


def approx_quantiles(current: DataFrame, qs=DEFAULT_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``layer, zoom, q, value``: approximate percentiles of each layer's valid values.

    A mergeable quantile sketch per task and layer; the value returned is always one of
    the layer's values, within ``1/accuracy`` of n in rank.
    """
    cells = current.select("layer", "zoom", F.explode("cells").alias("v")).where(F.col("v").isNotNull())
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    agg = cells.groupBy("layer", "zoom").agg(F.percentile_approx("v", qarr, accuracy).alias("vals"))
    return agg.select(
        "layer", "zoom",
        F.inline(F.arrays_zip(qarr.alias("q"), F.col("vals").alias("value"))),
    )
