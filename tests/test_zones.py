"""Parsing of zone polygons, and which cells they hold."""

import datetime as dt

import pytest

from gridfall.operators import zonal as Z
from gridfall.sources.zones import read_zones

DEGREE = 20037508.342789244 / 180  # metres of one degree of longitude


def _polygon(ring, kind="Polygon"):
    return f'{{"type": "{kind}", "coordinates": [{ring}]}}'


@pytest.mark.parametrize("geojson, reason", [
    (None, "null"), ('{"type": "Polygon", "coord', "bad_json"), (_polygon("[[0,0],[1,0],[1,1],[0,0]]", "MultiPolygon"), "not_polygon"),
    ('{"type": "Polygon"}', "bad_ring"), ('{"type": "Polygon", "coordinates": []}', "bad_ring"), (_polygon("[[0,0],[1,0],[0,0]]"), "bad_ring"),
    (_polygon("[[0,0],[1,0],[1,1],[0,1]]"), "bad_ring"), (_polygon('[["x",0],[1,0],[1,1],["y",0]]'), "bad_ring"),
    (_polygon('[["x",0],[1,0],[1,1],["x",0]]'), "bad_coordinate"), (_polygon("[[0,0],[181,0],[1,1],[0,0]]"), "bad_coordinate"),
    (_polygon("[[0,0],[1,86],[1,1],[0,0]]"), "bad_coordinate"), (_polygon("[[0,0],[1,0],[1,1],[0.0,0]]"), None),
])
def test_first_reason(spark, geojson, reason):
    row = read_zones(spark.createDataFrame([(1, " Zone ", geojson)], "zone_id bigint, name string, geojson string")).first()
    assert (row.name, row.valid, row.reason) == ("Zone", reason is None, reason)
    assert row.rings == (None if reason else [[[0, 0], [1, 0], [1, 1], [0, 0]]])


def test_zone_with_a_hole(spark):
    """A layer of 4 x 4 one-degree cells, and a zone over all of them but one in the middle."""
    ring = lambda a, b, c, d: f"[[{a},{b}],[{c},{b}],[{c},{d}],[{a},{d}],[{a},{b}]]"
    zones = spark.createDataFrame([(1, "a", "", _polygon(ring(-2, -2, 2, 2) + "," + ring(0, 0, 1, 1))), (2, "other", "", _polygon(ring(-2, -2, 2, 2)))],
                                  "zone_id bigint, layer string, name string, geojson string")
    layers = spark.createDataFrame(
        [("a", 0, "EPSG:3857", "float64", None, -2 * DEGREE, 2 * DEGREE * 1.0003, DEGREE, DEGREE, 2, 2, 2)],
        "layer string, zoom int, crs string, cell_type string, nodata double, x0 double, y0 double, cell_width double, cell_height double, "
        "tile_size int, layout_cols int, layout_rows int",
    )
    cells = Z.cells_in_zones(zones, read_zones(zones), layers)
    assert {(r.zone_id, r.x, r.y) for r in cells.collect()} == {(1, x, y) for x in range(4) for y in range(4)} - {(1, 2, 1)}
    day = lambda month, col, row, cells: ("a", 0, dt.datetime(2012, month, 1, 12), col, row, cells)
    tiles = spark.createDataFrame(
        [day(1, 0, 0, [1.0, 2.0, 3.0, None]), day(1, 1, 0, [5.0, 6.0, 100.0, 7.0]), day(2, 1, 1, [None] * 4)],  # 100 lies in the hole
        "layer string, zoom int, ts timestamp_ntz, tile_col int, tile_row int, cells array<double>",
    )
    inputs = Z.monthly_summaries(tiles), Z.zone_spans(Z.zone_masks(cells, layers), layers)
    assert tuple(Z.zonal_max(*inputs).first()) == (1, "a", 0, 7.0)
    assert tuple(Z.zonal_mean(*inputs).first()) == (1, "a", 0, 6, 4.0)
    assert [tuple(r)[3:] for r in Z.zonal_series_mean(*inputs).collect()] == [(dt.date(2012, 1, 1), 6, 4.0), (dt.date(2012, 2, 1), 0, None)]
    assert [r.max_value for r in Z.zonal_series_max(*inputs).collect()] == [7.0, None]
