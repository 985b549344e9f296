"""Normals, zonal quantiles and stored regrids of small layers."""

import datetime as dt

from gridfall.operators.zonal import compare_with_normal, compared_cells, monthly_summaries, ratio_tiles, zonal_series_quantiles
from gridfall.plans.layer_queries import resample_bilinear


def test_ratio_to_normal(spark):
    rows = [("a", 0, dt.date(2011, 1, 1), 0, 0, 2.0), ("a", 0, dt.date(2012, 1, 1), 0, 0, 6.0), ("a", 0, dt.date(2013, 1, 1), 0, 0, None),
            ("a", 0, dt.date(2012, 2, 1), 0, 0, 3.0), ("a", 0, dt.date(2012, 1, 1), 1, 0, 0.0)]
    composite = spark.createDataFrame(rows, "layer string, zoom int, month date, x bigint, y bigint, value double")
    got = {(r.month, r.x): (r.n_years, r.normal, r.ratio) for r in compare_with_normal(composite).collect()}
    assert got == {
        (dt.date(2011, 1, 1), 0): (2, 4.0, 0.5), (dt.date(2012, 1, 1), 0): (2, 4.0, 1.5),
        (dt.date(2012, 2, 1), 0): (1, 3.0, 1.0), (dt.date(2012, 1, 1), 1): (1, 0.0, None),
    }


def test_tiles_beside_their_normal(spark):
    """Whole tiles need no row for each cell; a month without any value gives no tile."""
    rows = [("a", 0, dt.date(2011, 1, 1), 1, 0, [2.0, 0.0, None, None]), ("a", 0, dt.date(2012, 1, 1), 1, 0, [6.0, 0.0, 5.0, None]),
            ("a", 0, dt.date(2012, 2, 1), 1, 0, [3.0, None, None, None]), ("a", 0, dt.date(2012, 3, 1), 1, 0, [None] * 4)]
    months = spark.createDataFrame(rows, "layer string, zoom int, month date, tile_col int, tile_row int, cells array<double>")
    layers = spark.sql("SELECT 'a' layer, 0 zoom, '' crs, '' cell_type, 0D nodata, 0D x0, 0D y0, 1D cell_width, 1D cell_height, 2 tile_size, 2 layout_cols, 1 layout_rows")
    compared = compare_with_normal(months)
    assert {(r.month, r.x, r.y): tuple(r)[5:] for r in compared_cells(compared, layers).collect()} == {
        (dt.date(2011, 1, 1), 2, 0): (2.0, 2, 4.0, 0.5), (dt.date(2012, 1, 1), 2, 0): (6.0, 2, 4.0, 1.5),
        (dt.date(2011, 1, 1), 3, 0): (0.0, 2, 0.0, None), (dt.date(2012, 1, 1), 3, 0): (0.0, 2, 0.0, None),
        (dt.date(2012, 1, 1), 2, 1): (5.0, 1, 5.0, 1.0), (dt.date(2012, 2, 1), 2, 0): (3.0, 1, 3.0, 1.0),
    }
    assert {r.month: r.cells for r in ratio_tiles(compared).collect()} == {
        dt.date(2011, 1, 1): [0.5, None, None, None], dt.date(2012, 1, 1): [1.5, None, 1.0, None], dt.date(2012, 2, 1): [1.0, None, None, None],
    }


def test_quantiles_of_cell_means(spark):
    """Cell k of a hundred has the monthly mean k; one zone holds NoData alone."""
    days = [dt.datetime(2012, 1, d, 12) for d in (1, 2)]
    rows = [("a", 0, day, 0, 0, [float(k + shift) for k in range(100)]) for day, shift in zip(days, (-1, 1))]
    rows.append(("a", 0, days[0], 1, 0, [None] * 100))
    tiles = spark.createDataFrame(rows, "layer string, zoom int, ts timestamp_ntz, tile_col int, tile_row int, cells array<double>")
    zones = spark.createDataFrame([(1, "a", 0, 0, 0, list(range(100))), (2, "a", 0, 1, 0, [0])], "zone_id bigint, layer string, zoom int, tile_col int, tile_row int, idx array<int>")
    full, empty = zonal_series_quantiles(monthly_summaries(tiles), zones).collect()
    assert (full.n_cells, full.mean_value) == (100, 49.5)
    assert all(abs(q - want) <= 1 for q, want in zip((full.q10, full.q50, full.q90), (9, 49, 89)))
    assert tuple(empty)[4:] == (0, None, None, None, None)
