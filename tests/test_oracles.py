"""Layer and file queries agree with the DuckDB reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from gridfall.plans import file_queries as fq
from gridfall.plans import layer_queries as lq
from gridfall.plans import oracles

from compare import assert_same, duck, duck_rows, rows_of

QUERIES = {
    "data_cells": lq.data_cells,
    "total_max": lq.total_max,
    "total_mean": lq.total_mean,
    "sample_points": lq.sample_points,
    "point_series": lq.point_series,
    "point_monthly_max": lq.point_monthly_max,
    "point_monthly_mean": lq.point_monthly_mean,
    "where_contains": lq.where_contains,
    "month_start_day_index": lq.month_start_day_index,
    "where_between": lq.where_between,
    "key_to_extent": lq.key_to_extent,
    "profile_rain_dates": fq.profile_rain_dates,
    "filter_extension": fq.filter_extension,
    "scan_files": fq.scan_files,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_query_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    sql = oracles.all_sql()[name]
    got = rows_of(QUERIES[name](spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert_same(got, want)
