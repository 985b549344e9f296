"""Putting zone rasters together, on pieces made up for the test."""

import datetime as dt

import pyarrow as pa
from gridfall.operators.zone_maps import _assemble


def test_zone_rasters_leave_together():
    piece = lambda value: [{"tile_col": 0, "tile_row": 1, "idx": [1, 2], "vals": [value, None]}]
    kind = pa.list_(pa.struct([("tile_col", pa.int32()), ("tile_row", pa.int32()), ("idx", pa.list_(pa.int32())), ("vals", pa.list_(pa.float64()))]))
    month = [dt.date(2012, 1, 1)] * 3
    batch = pa.table({
        "zone_id": [1, 2, 3], "layer": ["rain"] * 3, "zoom": [0] * 3, "month": month, "left": [0] * 3, "top": [2] * 3,
        "cols": [2] * 3, "rows": [2] * 3, "tile_size": [2] * 3, "pieces": pa.array([piece(1.0), piece(2.0), piece(3.0)], kind),
    }).to_batches()[0]
    found = list(_assemble([batch.slice(1)]))
    assert [b.num_rows for b in found] == [2]
    assert found[0].column("zone_id").to_pylist() == [2, 3]
    assert found[0].column("cells").to_pylist() == [[None, 2.0, None, None], [None, 3.0, None, None]]
