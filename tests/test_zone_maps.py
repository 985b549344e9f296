"""Rasters of zones: a small one by hand, and all of a catalog against the zonal series."""

import datetime as dt

import pytest

from gridfall.functions import tiff
from gridfall.operators.zone_maps import clip_to_zones
from gridfall.plans.layer_queries import zonal_series_mean
from gridfall.plans.zone_map_jobs import clip_layer_to_zones

LAYERS = "layer string, zoom int, crs string, cell_type string, nodata double, x0 double, y0 double, cell_width double, cell_height double, tile_size int, layout_cols int, layout_rows int"


def test_box_of_a_zone_over_two_tiles(spark):
    """The zone holds a cell in the west tile and an L of three in the east one."""
    jan, feb = dt.date(2012, 1, 1), dt.date(2012, 2, 1)
    months = spark.createDataFrame(
        [("a", 0, jan, 0, 1, [1.0, 2.0, 3.0, 4.0]), ("a", 0, jan, 1, 1, [5.0, 6.0, None, 8.0]), ("a", 0, feb, 1, 1, [None] * 4), ("a", 0, feb, 1, 0, [9.0] * 4)],
        "layer string, zoom int, month date, tile_col int, tile_row int, cells array<double>")
    masks = spark.createDataFrame([(7, "a", 0, 0, 1, [3]), (7, "a", 0, 1, 1, [0, 2, 3])], "zone_id bigint, layer string, zoom int, tile_col int, tile_row int, idx array<int>")
    layers = spark.createDataFrame([("a", 0, "EPSG:3857", "float64", None, 100.0, 50.0, 10.0, 10.0, 2, 2, 2)], LAYERS)
    got = {r.month: r for r in clip_to_zones(months, masks, layers).collect()}
    assert got.keys() == {jan, feb}
    assert all((r.cols, r.rows, r.xmin, r.ymax) == (3, 2, 110.0, 30.0) for r in got.values())
    assert (got[jan].cells, got[jan].n_valid) == ([None, 5.0, None, 4.0, None, 8.0], 3)
    assert (got[feb].cells, got[feb].n_valid) == ([None] * 6, 0)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_rasters_hold_the_cells_of_the_series(spark, data_root, out_dir, name):
    folder = f"{data_root}/{name}"
    want = {(r.zone_id, r.layer, r.month): (r.n_cells, r.mean_value) for r in zonal_series_mean(spark, folder).collect()}
    rows = clip_layer_to_zones(spark, folder, out_dir).collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        valid = [v for v in r.cells if v is not None]
        n, mean = want[r.zone_id, r.layer, r.month]
        assert len(r.cells) == r.cols * r.rows and r.n_valid == len(valid) == n
        assert not valid or sum(valid) / n == pytest.approx(mean, rel=1e-9)
    r = rows[len(rows) // 2]
    with open(f"{out_dir}/files/{r.layer}/{r.zoom}/{r.zone_id}/{r.month:%Y-%m}.tif", "rb") as file:
        raster = tiff.decode(file.read())
    assert (raster.xmin, raster.ymax, raster.cols, raster.rows) == (r.xmin, r.ymax, r.cols, r.rows)
    assert [None if v != v else v for v in raster.bands[0].tolist()] == r.cells
