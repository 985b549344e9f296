"""Jobs from raster files to stored results, on a few small files made up for the tests."""

import datetime as dt
import json

import numpy as np
import pytest

from gridfall.functions import tiff
from gridfall.plans import file_queries
from gridfall.plans.results import series_documents, summary_documents

RAW = "file:/data/rain/raw/m00000/2012/"
TILE = "layer string, zoom int, ts timestamp_ntz, tile_col int, tile_row int, cells array<double>"


def _raster(crs="EPSG:4326", nodata=-9999.9, **other):
    """Four by two cells of 20 degrees around the origin; one has no value."""
    cells = np.array([1.0, 2.0, 3.0, 4.0, 5.0, np.nan, 7.0, 8.0])
    given = {"cell_type": "float32", "tags": {"source": "made up"}, **other}
    return tiff.Raster(4, 2, [cells], crs=crs, xmin=-40.0, ymax=20.0, scale_x=20.0, scale_y=20.0, nodata=nodata, **given)


@pytest.fixture()
def listing(spark, out_dir):
    good = tiff.encode(_raster())
    files = {
        "rain_2012.05.01.tif": good, "grid_latest.tif": good, "rain_2012.05.02.tif": good[: len(good) - 20],
        "rain_2012.05.03.tif": tiff.encode(_raster("EPSG:32632")), "rain_2012.05.04.tif.md5": b"0",
    }
    rows = [(RAW + name, dt.datetime(2012, 6, 1), len(content), bytearray(content)) for name, content in files.items()]
    spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary").write.parquet(f"{out_dir}/rain_files.parquet")
    return out_dir


def _reasons(spark, folder, column):
    return {r.path.removeprefix(RAW): r[column] for r in spark.read.parquet(f"{folder}/quarantine").collect()}


@pytest.mark.parametrize("kind", ["uint16", "int16", "float32", "float64"])
@pytest.mark.parametrize("nodata", [None, 99.0])
@pytest.mark.parametrize("compress", [True, False])
def test_rasters_come_back(kind, nodata, compress):
    back = tiff.decode(tiff.encode(_raster(nodata=nodata, cell_type=kind), compress))
    np.testing.assert_array_equal(back.bands[0], _raster().bands[0])
    assert (back.crs, back.xmin, back.ymin, back.xmax, back.ymax, back.tags) == ("EPSG:4326", -40.0, -20.0, 40.0, 20.0, {"source": "made up"})


def test_a_raster_that_uses_every_value_keeps_its_gaps():
    cells = np.append(np.arange(256.0), np.nan)
    back = tiff.decode(tiff.encode(tiff.Raster(257, 1, [cells], "uint8", "EPSG:4326", 0.0, 1.0, 1.0, 1.0)))
    np.testing.assert_array_equal(back.bands[0], cells)


@pytest.mark.parametrize("with_cells", [True, False])
@pytest.mark.parametrize("compress", [True, False])
def test_files_cut_off_in_their_data_are_errors(with_cells, compress):
    whole = tiff.encode(_raster(), compress)
    tiff.decode(whole, with_cells)
    with pytest.raises(tiff.TiffError):
        tiff.decode(whole[:-4], with_cells)


def test_dated_scenes_and_quarantine(spark, listing):
    scenes = file_queries.read_dated_scenes(spark, listing, f"{listing}/out")
    assert {r.path.removeprefix(RAW): r.bands[0] for r in scenes.collect()} == {
        name: [1, 2, 3, 4, 5, None, 7, 8] for name in ("rain_2012.05.01.tif", "rain_2012.05.03.tif")
    }
    assert _reasons(spark, f"{listing}/out", "status") == {"grid_latest.tif": "no_date", "rain_2012.05.02.tif": "bad_tiff", "rain_2012.05.04.tif.md5": "not_tif"}


def test_json_documents(spark):
    stats = spark.createDataFrame([("a", 0, 2.5, None)], "layer string, zoom int, max_value double, mean_value double")
    assert {r.stat: json.loads(r.body) for r in summary_documents(stats).collect()} == {
        "max": [{"model": "a", "data": {"max": 2.5}}], "mean": [{"model": "a", "data": {"mean": None}}],
    }
    months = spark.createDataFrame([(1, "a", dt.date(2012, 2, 1), None), (1, "a", dt.date(2012, 1, 1), 0.5)], "zone_id bigint, layer string, month date, mean_value double")
    body = json.loads(series_documents(months, ["zone_id", "layer"], "mean_value", "mean").first().body)
    assert body == [{"model": "a", "data": [{"time": "2012-01-01T00:00:00.000", "mean": 0.5}, {"time": "2012-02-01T00:00:00.000", "mean": None}]}]
