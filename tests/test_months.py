"""Monthly composites of tiles and the maps drawn from them."""

import datetime as dt
import os
from gridfall.operators.zonal import monthly_tiles
from gridfall.plans.layer_queries import monthly_composite


def test_months_skip_nodata_days(spark):
    tiles = spark.createDataFrame(
        [("a", 0, dt.datetime(2012, 1, 1, 12), 0, 0, [10.0, 2.0, None, None]), ("a", 0, dt.datetime(2012, 1, 31, 12), 0, 0, [0.0, None, None, 3.0]),
         ("a", 0, dt.datetime(2012, 2, 1, 12), 0, 0, [1.0] * 4)],
        "layer string, zoom int, ts timestamp_ntz, tile_col int, tile_row int, cells array<double>",
    )
    got = {r.month: (r.n_days, r.cells) for r in monthly_tiles(tiles).collect()}
    assert got == {dt.date(2012, 1, 1): ([2, 1, 0, 1], [5.0, 2.0, None, 3.0]), dt.date(2012, 2, 1): ([1] * 4, [1.0] * 4)}
    strict = {r.month: r.cells for r in monthly_tiles(tiles, strict=True).collect()}
    assert strict[dt.date(2012, 1, 1)] == [5.0, None, None, None]
