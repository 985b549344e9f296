"""Column expressions for map projections, calendar keys and space-time keys.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Radius of the Web Mercator sphere (EPSG:3857), metres.
EARTH_RADIUS = 6378137.0
#: Half the width of the Web Mercator square, metres.
MERCATOR_HALF = math.pi * EARTH_RADIUS
#: Latitude band a lon/lat point must lie in to be projected (degrees).
MAX_LAT = 85.06
MAX_LON = 180.0


def mercator_x(lon: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def inverse_mercator_lon(x: Column) -> Column:
    return F.degrees(x / F.lit(EARTH_RADIUS))


def inverse_mercator_lat(y: Column) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2))


def usable_lonlat(lon: Column, lat: Column) -> Column:
    """True for a non-NULL position inside the projectable band (NaN is never usable)."""
    return F.coalesce(
        lon.isNotNull()
        & lat.isNotNull()
        & lon.between(-MAX_LON, MAX_LON)
        & lat.between(-MAX_LAT, MAX_LAT),
        F.lit(False),
    )


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a DATE (no zone shift)."""
    return F.trunc(F.to_date(ts), "month")


def day_index(ts: Column) -> Column:
    """Whole days from 2000-01-01 to the timestamp's date."""
    return F.datediff(F.to_date(ts), F.lit("2000-01-01").cast("date"))


def year_bounds(year: int) -> tuple[Column, Column]:
    """Half-open ``[start, next start)`` of a calendar year as zone-free timestamps."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return start, end


def zorder_key(col: Column, row: Column, t: Column) -> Column:
    """Interleave the low 21 bits of ``col``, ``row`` and ``t`` into one 63-bit key.

    Bit k of col goes to bit 3k, of row to 3k+1 and of t to 3k+2. Built from shifts and
    masks so it stays a codegen'd expression.
    """
    key = F.lit(0).cast("long")
    c, r, tt = col.cast("long"), row.cast("long"), t.cast("long")
    for k in range(21):
        key = (
            key.bitwiseOR(F.shiftleft(F.shiftright(c, k).bitwiseAND(1), 3 * k))
            .bitwiseOR(F.shiftleft(F.shiftright(r, k).bitwiseAND(1), 3 * k + 1))
            .bitwiseOR(F.shiftleft(F.shiftright(tt, k).bitwiseAND(1), 3 * k + 2))
        )
    return key


def space_time_zkey(tile_col: Column, tile_row: Column, ts: Column) -> Column:
    """Z-curve key of a tile and day; days are offset by 2^20 so dates before 2000 fit."""
    return zorder_key(tile_col, tile_row, day_index(ts) + F.lit(1 << 20))
