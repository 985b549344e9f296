"""Projections against published values, and warps of small rasters to other systems."""

import numpy as np
import pytest

from gridfall.functions import tiff
from gridfall.plans.jobs import warp_multiband_scenes
from gridfall.sources.sinks import read_bytes


@pytest.fixture()
def world(spark):
    cells = [[None if k % 7 == 0 else float(k % 5) for k in range(36 * 18)]]
    return spark.createDataFrame(
        [("a.tif", "EPSG:4326", -180.0, -90.0, 180.0, 90.0, 36, 18, cells)],
        "path string, crs string, xmin double, ymin double, xmax double, ymax double, cols int, rows int, bands array<array<double>>",
    )


@pytest.fixture()
def two_bands(spark):
    """Two made-up bands on one grid near 9 E 45 N; each lacks another cell."""
    red, nir = [[float(k) for k in range(48)] for _ in range(2)]
    red[5], nir = None, [v + 100 for v in nir]
    nir[20] = None
    rows = [("a", "EPSG:32632", 500_000.0, 4_980_000.0, 508_000.0, 4_986_000.0, 8, 6, [red, nir]),
            ("world", "EPSG:4326", -180.0, -90.0, 180.0, 90.0, 8, 6, [red, nir]), ("odd", "EPSG:1", 0.0, 0.0, 1.0, 1.0, 8, 6, [red])]
    return spark.createDataFrame(rows, "scene string, crs string, xmin double, ymin double, xmax double, ymax double, cols int, rows int, bands array<array<double>>")


def test_satellite_scenes_become_files_with_two_bands(spark, sf_tiny, out_dir):
    scenes = warp_multiband_scenes(spark, sf_tiny, "EPSG:3857", out_dir=out_dir).collect()
    files = {r.scene_id: tiff.decode(read_bytes(r.path)) for r in spark.read.parquet(f"{out_dir}/manifest").collect()}
    assert len(files) == len(scenes) > 0
    for r in scenes:
        back = files[r.scene_id]
        assert (back.crs, back.cols, back.rows, len(back.bands)) == ("EPSG:3857", r.cols, r.rows, 2)
        for band, cells in zip(back.bands, r.bands):
            np.testing.assert_array_equal(band, [np.nan if v is None else v for v in cells])
