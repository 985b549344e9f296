"""Ingest of rainfall rasters, whole and as a stream, over small rasters made up here."""

import datetime as dt

import numpy as np
import pytest

from gridfall.functions import tiff
from gridfall.plans.jobs import ingest_rain_layer
from gridfall.streaming.ingest_stream import run_ingest_stream, run_layouts

FILES = "path string, modificationTime timestamp, length bigint, content binary"
PREFIX = "file:/data/rain/mercator/m00001/2012/"


def _file(name: str, cells: list, xmin: float = 0.0):
    """A raster of two columns and one row with cells of one metre."""
    raster = tiff.Raster(
        cols=2, rows=1, bands=[np.array(cells, dtype="float64")], cell_type="float32", crs="EPSG:3857",
        xmin=xmin, ymax=1.0, scale_x=1.0, scale_y=1.0, nodata=-9999.0, tags={},
    )
    content = tiff.encode(raster)
    return (PREFIX + name, dt.datetime(2012, 1, 2), len(content), bytearray(content))


@pytest.fixture()
def listings(spark, out_dir):
    """An early listing with a broken file, and a late one that overlaps it on one day."""
    early = [_file("b-2012.01.01.tif", [1.0, 2.0]), _file("b-2012.02.01.tif", [5.0, 6.0], 1.0),
             (PREFIX + "c-2012.01.01.tif", dt.datetime(2012, 1, 2), 3, bytearray(b"bad"))]
    late = [_file("a-2012.01.01.tif", [np.nan, 9.0])]
    return [spark.createDataFrame(rows, FILES).coalesce(1) for rows in (early, late)]


def _tiles(frame):
    return {(r.run, r.ts.month, r.tile_col, r.tile_row): r.cells[:3] for r in frame.collect()}


WANT = {("m00001", 1, 0, 0): [1.0, 9.0, None], ("m00001", 2, 0, 0): [None, 5.0, 6.0]}


def test_whole_ingest_merges_and_sets_aside(spark, listings, out_dir):
    listings[0].union(listings[1]).write.parquet(f"{out_dir}/in/rain_files.parquet")
    for _ in range(2):  # a second run replaces the first
        assert _tiles(ingest_rain_layer(spark, f"{out_dir}/in", out_dir=f"{out_dir}/out")) == WANT
    assert [r.status for r in spark.read.parquet(f"{out_dir}/out/quarantine").collect()] == ["bad_tiff"]


def test_stream_equals_whole_ingest_after_a_stop(spark, listings, out_dir):
    layout = run_layouts(listings[0].union(listings[1]), 512)
    source, root = f"{out_dir}/in", f"{out_dir}/state"
    listings[0].write.mode("append").parquet(source)
    first = _tiles(run_ingest_stream(spark, source, layout, root, "*.parquet"))
    assert first["m00001", 1, 0, 0] == [1.0, 2.0, None]
    listings[1].write.mode("append").parquet(source)
    assert _tiles(run_ingest_stream(spark, source, layout, root, "*.parquet")) == WANT
