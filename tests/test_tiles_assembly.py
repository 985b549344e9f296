"""Dense tile assembly from sparse cells: every position present, in order, NULL where
no value was given, and tiles listed without values come out all NULL."""

from __future__ import annotations

from gridfall.operators.tiles import assemble_tiles


def test_assemble_tiles_fills_gaps(spark):
    cells = spark.createDataFrame(
        [("a", 0, 1.0), ("a", 3, 4.0), ("a", 8, 9.0), ("b", 4, 0.0)], "key string, idx int, value double"
    )
    tiles = spark.createDataFrame([("a", 3), ("b", 3), ("c", 3)], "key string, tile_size int")
    got = {r["key"]: r["cells"] for r in assemble_tiles(cells, ["key"], tiles).collect()}
    assert got["a"] == [1.0, None, None, 4.0, None, None, None, None, 9.0]
    assert got["b"] == [None, None, None, None, 0.0, None, None, None, None]
    assert got["c"] == [None] * 9
