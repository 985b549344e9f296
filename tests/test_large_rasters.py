"""Large GeoTIFFs in windows, against the same raster held whole."""

import glob

import numpy as np
import pytest

from gridfall.functions import tiff


@pytest.fixture(scope="module")
def raster():
    cells = np.random.default_rng(3).uniform(0, 50, (70, 110))
    cells[20:30, 40:60] = np.nan
    return tiff.Raster(110, 70, [cells.ravel()], "float64", "EPSG:4326", -130.0, 55.0, 0.7, 0.5)


def test_window_reads_only_its_blocks(raster):
    class Counted(bytes):
        read = 0

        def __getitem__(self, part):
            found = super().__getitem__(part)
            Counted.read += len(found) if isinstance(part, slice) else 1
            return found

    wide = tiff.Raster(2000, 300, [np.arange(600_000.0)], "float64", "EPSG:3857", 0.0, 0.0, 1.0, 1.0)
    data = tiff.encode(wide, compress=False)
    got = tiff.decode(Counted(data), window=(1990, 120, 10, 3)).bands[0]
    assert got.tolist() == [y * 2000.0 + x for y in (120, 121, 122) for x in range(1990, 2000)]
    assert Counted.read < len(data) / 20
