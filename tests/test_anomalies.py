"""Anomalies of large tiles: work grows with the cells, not with their square."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from gridfall.operators.tiles import TILE_KEY, map_tiles


def test_anomalies_of_a_large_tile(spark):
    cells = F.transform(F.sequence(F.lit(0), F.lit(512 * 512 - 1)), lambda i: F.when(i > 1, (i % 2).cast("double")))
    key = {"layer": F.lit("a"), "zoom": F.lit(0), "ts": F.lit("2012-01-01").cast("timestamp_ntz"), "tile_col": F.lit(0), "tile_row": F.lit(0)}
    start = time.monotonic()
    got = map_tiles(spark.range(1).withColumns({**key, "cells": cells}).select(*TILE_KEY, "cells")).first()["cells"]
    assert got[:4] == [None, None, -0.5, 0.5] and len(got) == 512 * 512
    assert time.monotonic() - start < 60
