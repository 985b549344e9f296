"""Zonal statistics against aggregates over single cells, and aggregates of the caller's own."""

import numpy as np
import pytest
from compare import rows_of
from pyspark.sql import functions as F

from gridfall import tables
from gridfall.operators import aggregates as A
from gridfall.operators import zonal as Z
from gridfall.plans import layer_queries as Q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def cells(spark, folder):
    """Every valid or missing value of every cell in a zone."""
    current, masks, _ = Q._zone_values(spark, folder)
    zv = Z.zone_tile_values(current, masks)
    return zv.select(*Z.ZONE_ID, "ts", F.trunc("ts", "month").alias("month"), "tile_col", "tile_row", F.inline(F.arrays_zip(F.col("idx").alias("i"), F.col("vals").alias("v")))).cache()


def _close(got, want, value):
    keys = [c for c in got.columns if c != value]
    want = want.select(*keys, F.col(value).alias("want"))
    both = got.join(want, (F.lit(True) if not keys else [c for c in keys]), "full")
    wrong = ~(F.col(value).eqNullSafe(F.col("want")) | F.coalesce(F.abs(F.col(value) - F.col("want")) < 1e-9, F.lit(False)))
    assert both.where(wrong).isEmpty() and got.count() == want.count() > 0


def test_over_all_times(spark, folder, cells):
    whole = cells.groupBy(*Z.ZONE_ID).agg(F.max("v").alias("max_value"), F.count("v").alias("n_cells"), F.avg("v").alias("mean_value"))
    _close(Q.zonal_max(spark, folder), whole, "max_value")
    _close(Q.zonal_mean(spark, folder), whole, "mean_value")
    year = cells.where("year(ts) = 2012").groupBy(*Z.ZONE_ID, F.lit(2012).alias("year")).agg(F.count("v").alias("n_cells"), F.avg("v").alias("mean_value"))
    _close(Q.zonal_mean_for_year(spark, folder), year, "mean_value")


def test_monthly_series(spark, folder, cells):
    means = cells.groupBy(*Z.ZONE_ID, "month", "tile_col", "tile_row", "i").agg(F.avg("v").alias("c"))
    want = means.groupBy(*Z.ZONE_ID, "month").agg(F.count("c").alias("n_cells"), F.max("c").alias("max_value"), F.avg("c").alias("mean_value"))
    _close(Q.zonal_series_mean(spark, folder), want, "mean_value")
    _close(Q.zonal_series_max(spark, folder), want, "max_value")


def test_histogram(spark, folder, cells):
    classes = [F.count(F.when((F.col("v") <= high) & (F.col("v") > low), 1)) for low, high in zip((-np.inf, *A.RAIN_CLASSES), (*A.RAIN_CLASSES, np.inf))]
    want = cells.groupBy(*Z.ZONE_ID, "month").agg(F.count("v").alias("n_values"), F.array(*classes).alias("counts"))
    assert rows_of(Q.zonal_rain_histogram(spark, folder)) == rows_of(want)


def test_any_aggregate_and_group(spark, folder):
    """The library's own yearly summary, written as a caller would."""
    both = lambda a, b: np.array([a[0] + b[0], a[1] + b[1], min(a[2], b[2]), max(a[3], b[3])])
    summary = A.Aggregate(
        lambda: np.array([0, 0, np.inf, -np.inf]),
        lambda state, v: both(state, [len(v), v.sum(), v.min(initial=np.inf), v.max(initial=-np.inf)]), both,
    )
    current, masks, _ = Q._zone_values(spark, folder)
    got = A.aggregate_zones(Z.zone_tile_values(current, masks), summary, {"year": F.year("ts")})
    found = {(r.zone_id, r.layer, r.year): r.result for r in got.collect()}
    want = Q.zonal_summary_by_key(spark, folder).collect()
    assert len(found) == len(want) > 0
    for r in want:
        n, total, least, most = found[r.zone_id, r.layer, r.year]
        assert n == r.n_cells and (n == 0 or (total, least, most) == (pytest.approx(r.sum_value), r.min_value, r.max_value))
