"""Yearly extremes of small tiles against a plain count, day by day."""

import datetime as dt
import random

from gridfall.operators.extremes import extreme_cells, yearly_extremes


def plain(values: dict, days: int = 366) -> tuple:
    """Measures of one cell from its values by day of the year; other days have none."""
    spells = {True: 0, False: 0}
    for wet in spells:
        run = 0
        for day in range(1, days + 1):
            run = run + 1 if values.get(day) is not None and (values[day] >= 1) == wet else 0
            spells[wet] = max(spells[wet], run)
    known = [v for v in values.values() if v is not None]
    fives = [[values.get(d + k) for k in range(5)] for d in range(1, days - 3)]
    fives = [sum(f) for f in fives if None not in f]
    return len(known), sum(v >= 1 for v in known), max(known, default=None), max(fives, default=None), spells[False], spells[True]


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(4)
    noon = lambda year, day: dt.datetime(year, 1, 1, 12) + dt.timedelta(day - 1)
    rows, want = [], {}
    for year in (2011, 2012):
        dates = [d for d in range(1, 367 if year == 2012 else 366) if d % 50 > 3]  # whole days are missing
        rows += [("a", 0, noon(year, d), 1, 0, [9.0] * 4) for d in dates]  # this position has data every day
        cells = [{d: 0.0 for d in dates} for _ in range(4)]
        for day in dates:
            for hour in range(rng.choice([0, 0, 1, 1, 2])):
                tile = [rng.choice([None, 0.0, 0.5, 1.0, 2.5, 30.0]) for _ in range(3)] + [None]
                rows.append(("a", 0, noon(year, day) + dt.timedelta(hours=hour), 0, 2, tile))
                for cell, value in zip(cells, tile):
                    held = cell[day] if hour else None
                    cell[day] = max((v for v in (held, value) if v is not None), default=None)
        want |= {(year, i % 2, 4 + i // 2): plain(cell) for i, cell in enumerate(cells)}
    rng.shuffle(rows)
    tiles = spark.createDataFrame(rows, "layer string, zoom int, ts timestamp_ntz, tile_col int, tile_row int, cells array<double>").repartition(5)
    layers = spark.createDataFrame([("a", 0, "EPSG:3857", "float64", None, 0.0, 0.0, 1.0, 1.0, 2, 2, 3)], "layer string, zoom int, crs string, cell_type string, nodata double, x0 double, y0 double, cell_width double, cell_height double, tile_size int, layout_cols int, layout_rows int")
    got = {(r.year, r.x, r.y): tuple(r)[5:] for r in extreme_cells(yearly_extremes(tiles), layers).collect()}
    assert len(got) == 16 and {k: v for k, v in got.items() if k[1] < 2} == want
    assert {v for k, v in got.items() if k[0] == 2011 and k[1] > 1} == {(365 - 31, 365 - 31, 9.0, 45.0, 0, 46)}
