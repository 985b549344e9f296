"""Stored layers keep their earlier versions, and composites are updated in steps."""

import datetime as dt

import pytest
from gridfall.operators.tiles import merge_tile_rewrites
from gridfall.plans import composite_jobs

LAYERS = (
    "layer string, zoom int, crs string, cell_type string, nodata double, x0 double, y0 double, cell_width double, cell_height double, "
    "tile_size int, layout_cols int, layout_rows int, band_names array<string>"
)
LOG = "layer string, zoom int, ts timestamp_ntz, tile_col int, tile_row int, cells array<double>, written_at timestamp"
UTC = dt.timezone.utc


@pytest.fixture()
def layers(spark):
    return spark.createDataFrame([(n, 0, "EPSG:3857", "float64", -1.0, 0.0, 0.0, 1.0, 1.0, 2, 4, 4, ["rain"]) for n in ("a", "b")], LAYERS)


def _write(day, cells, written, layer="a", col=0):
    return (layer, 0, dt.datetime(2012, 1, day, 12), col, 0, cells, dt.datetime(2012, 2, written, tzinfo=UTC))


def _cells(df):
    return sorted((r.layer, r.tile_col, r.cells) for r in df.collect())


def test_the_state_of_a_composite_needs_no_python_workers(spark, layers, out_dir, monkeypatch):
    log = spark.createDataFrame([_write(1, [1.0] * 4, 1)], LOG)
    monkeypatch.setattr(type(spark), "createDataFrame", None)  # its rows come from Python workers
    composite_jobs.store_composite(log, layers, out_dir, "2012-02-05")
    assert spark.read.json(f"{out_dir}/states").first().until == "2012-02-05"
