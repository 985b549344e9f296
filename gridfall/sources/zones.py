"""Query zones: GeoJSON polygons parsed, validated and projected with Spark's own
JSON (variant) functions, so no geometry library runs per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfall.functions.geo import MAX_LAT, MAX_LON, mercator_x, mercator_y

RINGS_TYPE = "array<array<array<double>>>"


def _all(arr: Column, pred) -> Column:
    """True when ``pred`` holds for every element (and for an empty array)."""
    return F.size(F.filter(arr, lambda e: ~F.coalesce(pred(e), F.lit(False)))) == 0


def _is_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"))


def read_zones(zones: DataFrame) -> DataFrame:
    """``zone_id, name, valid, reason, rings``: each zone with the first reason it is
    rejected (``null``, ``bad_json``, ``not_polygon``, ``bad_ring``,
    ``bad_coordinate``) or NULL, and its rings exactly as given when valid."""
    v = F.expr("try_parse_json(geojson)")
    parsed = zones.select(
        "zone_id", "name", "geojson", v.alias("v"),
    ).select(
        "zone_id", "name", "geojson", "v",
        F.expr("try_variant_get(v, '$.type', 'string')").alias("gtype"),
        F.expr("try_variant_get(v, '$.coordinates', 'array<array<array<variant>>>')").alias("raw"),
        F.expr(f"try_variant_get(v, '$.coordinates', '{RINGS_TYPE}')").alias("num"),
    ).withColumn(
        "values",
        # numbers compare by value, anything else as text
        F.expr("transform(raw, r -> transform(r, p -> transform(p, e -> struct(try_variant_get(e, '$', 'double'), if(try_variant_get(e, '$', 'double') IS NULL, try_variant_get(e, '$', 'string'), NULL)))))"),
    )
    raw, num, values = F.col("raw"), F.col("num"), F.col("values")
    ring_ok = _all(
        F.sequence(F.lit(1), F.greatest(F.size(raw), F.lit(1))),
        lambda i: (F.size(F.element_at(raw, i)) >= 4)
        & F.element_at(F.element_at(values, i), 1).eqNullSafe(F.element_at(F.element_at(values, i), -1)),
    )
    rings_ok = raw.isNotNull() & (F.size(raw) > 0) & ring_ok

    def position_ok(p: Column) -> Column:
        return (
            (F.size(p) == 2)
            & _is_number(F.element_at(p, 1))
            & _is_number(F.element_at(p, 2))
        )

    coords_ok = _all(raw, lambda ring: _all(ring, position_ok)) & _all(
        num,
        lambda ring: _all(
            ring,
            lambda p: F.element_at(p, 1).between(-MAX_LON, MAX_LON) & F.element_at(p, 2).between(-MAX_LAT, MAX_LAT),
        ),
    )
    reason = (
        F.when(F.col("geojson").isNull(), F.lit("null"))
        .when(F.col("v").isNull(), F.lit("bad_json"))
        .when(~F.coalesce(F.col("gtype") == "Polygon", F.lit(False)), F.lit("not_polygon"))
        .when(~F.coalesce(rings_ok, F.lit(False)), F.lit("bad_ring"))
        .when(~F.coalesce(coords_ok, F.lit(False)), F.lit("bad_coordinate"))
    )
    out = parsed.withColumn("reason", reason)
    return out.select(
        "zone_id",
        F.regexp_replace(F.col("name"), r"^\s+|\s+$", "").alias("name"),
        F.col("reason").isNull().alias("valid"),
        "reason",
        F.when(F.col("reason").isNull(), num).alias("rings"),
    )


def project_rings(rings: Column) -> Column:
    """Every vertex ``[lon, lat]`` replaced by Web Mercator ``[px, py]``."""
    return F.transform(
        rings,
        lambda ring: F.transform(
            ring, lambda p: F.array(mercator_x(F.element_at(p, 1)), mercator_y(F.element_at(p, 2)))
        ),
    )


def project_zones(parsed: DataFrame) -> DataFrame:
    """``zone_id, rings, xmin, ymin, xmax, ymax`` in Web Mercator for valid zones."""
    proj = parsed.where("valid").select("zone_id", project_rings(F.col("rings")).alias("rings"))
    xs = F.flatten(F.transform("rings", lambda r: F.transform(r, lambda p: F.element_at(p, 1))))
    ys = F.flatten(F.transform("rings", lambda r: F.transform(r, lambda p: F.element_at(p, 2))))
    return proj.select(
        "zone_id", "rings",
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"),
    )
