"""Reference SQL (DuckDB dialect) that states what several layer queries return.

Each statement runs over the catalog tables registered as views under their own names
and is written from the definitions, independently of the Spark plans, so a test can
compare the two engines row by row.
"""

from __future__ import annotations

#: The current layer: valid log rows, the latest write per key (distinct rows tied at the
#: latest time drop the key), NaN and the layer's sentinel as NULL.
CURRENT_TILES = """
WITH valid AS (
  SELECT t.layer, t.zoom, t.ts, t.tile_col, t.tile_row, t.cells, t.written_at
  FROM rain_tiles t JOIN layers l ON t.layer = l.layer AND t.zoom = l.zoom
  WHERE t.tile_col BETWEEN 0 AND l.layout_cols - 1 AND t.tile_row BETWEEN 0 AND l.layout_rows - 1
    AND t.cells IS NOT NULL AND len(t.cells) = l.tile_size * l.tile_size
), newest AS (
  SELECT layer, zoom, ts, tile_col, tile_row, max(written_at) AS mw FROM valid GROUP BY ALL
), latest AS (
  SELECT DISTINCT v.* FROM valid v JOIN newest n USING (layer, zoom, ts, tile_col, tile_row)
  WHERE v.written_at = n.mw
), single AS (
  SELECT layer, zoom, ts, tile_col, tile_row FROM latest GROUP BY ALL HAVING count(*) = 1
), current_tiles AS (
  SELECT c.layer, c.zoom, c.ts, c.tile_col, c.tile_row,
         list_transform(c.cells, lambda v: CASE WHEN isnan(v) OR v = m.nodata THEN NULL ELSE v END) AS cells,
         c.written_at
  FROM latest c JOIN single USING (layer, zoom, ts, tile_col, tile_row)
  JOIN layers m ON c.layer = m.layer AND c.zoom = m.zoom
), elements AS (
  SELECT c.layer, c.zoom, c.ts, c.tile_col, c.tile_row, m.tile_size,
         unnest(c.cells) AS v, generate_subscripts(c.cells, 1) - 1 AS i
  FROM current_tiles c JOIN layers m ON c.layer = m.layer AND c.zoom = m.zoom
), points_on AS (
  SELECT p.point_id, l.layer, l.zoom, l.tile_size,
         CAST(floor((6378137.0 * radians(p.lon) - l.x0) / l.cell_width) AS BIGINT) AS x,
         CAST(floor((l.y0 - 6378137.0 * ln(tan(pi() / 4 + radians(p.lat) / 2))) / l.cell_height) AS BIGINT) AS y,
         l.layout_cols * l.tile_size AS w, l.layout_rows * l.tile_size AS h
  FROM points p JOIN layers l ON p.layer = l.layer AND l.zoom = 0
  WHERE p.lon BETWEEN -180 AND 180 AND p.lat BETWEEN -85.06 AND 85.06
    AND NOT isnan(p.lon) AND NOT isnan(p.lat)
), samples AS (
  SELECT p.point_id, p.layer, p.zoom, c.ts, p.x, p.y, p.tile_size,
         c.cells[CAST((p.y % p.tile_size) * p.tile_size + p.x % p.tile_size AS INTEGER) + 1] AS value
  FROM points_on p JOIN current_tiles c
    ON c.layer = p.layer AND c.zoom = p.zoom
   AND c.tile_col = p.x // p.tile_size AND c.tile_row = p.y // p.tile_size
  WHERE p.x >= 0 AND p.x < p.w AND p.y >= 0 AND p.y < p.h
)
"""

MERGE_TILE_REWRITES = CURRENT_TILES + "SELECT * FROM current_tiles"

DATA_CELLS = CURRENT_TILES + """
SELECT layer, zoom, ts, CAST(tile_col * tile_size + i % tile_size AS BIGINT) AS x,
       CAST(tile_row * tile_size + i // tile_size AS BIGINT) AS y, v AS value
FROM elements WHERE v IS NOT NULL
"""

TOTAL_MAX = CURRENT_TILES + "SELECT layer, zoom, max(v) AS max_value FROM elements GROUP BY ALL"

TOTAL_MEAN = CURRENT_TILES + (
    "SELECT layer, zoom, count(v) AS n_cells, avg(v) AS mean_value FROM elements GROUP BY ALL"
)

SAMPLE_POINTS = CURRENT_TILES + "SELECT point_id, layer, zoom, ts, x, y, value FROM samples"

POINT_SERIES = CURRENT_TILES + "SELECT point_id, layer, zoom, ts, value FROM samples"

POINT_MONTHLY_MAX = CURRENT_TILES + """
SELECT point_id, layer, zoom, CAST(date_trunc('month', ts) AS DATE) AS month, max(value) AS max_value
FROM samples GROUP BY ALL
"""

POINT_MONTHLY_MEAN = CURRENT_TILES + """
SELECT point_id, layer, zoom, CAST(date_trunc('month', ts) AS DATE) AS month,
       count(value) AS n_values, avg(value) AS mean_value
FROM samples GROUP BY ALL
"""

WHERE_CONTAINS = CURRENT_TILES + """
SELECT point_id, layer, zoom, ts, CAST(x // tile_size AS INTEGER) AS tile_col, CAST(y // tile_size AS INTEGER) AS tile_row
FROM samples
"""

MONTHLY_COMPOSITE = CURRENT_TILES + """
SELECT layer, zoom, CAST(date_trunc('month', ts) AS DATE) AS month,
       CAST(tile_col * tile_size + i % tile_size AS BIGINT) AS x,
       CAST(tile_row * tile_size + i // tile_size AS BIGINT) AS y,
       count(v) AS n_days, avg(v) AS value
FROM elements GROUP BY ALL
"""

MONTH_START_DAY_INDEX = CURRENT_TILES + """
SELECT layer, zoom, ts, tile_col, tile_row, CAST(date_trunc('month', ts) AS DATE) AS month,
       CAST(date_diff('day', DATE '2000-01-01', CAST(ts AS DATE)) AS INTEGER) AS day_index
FROM current_tiles
"""

WHERE_BETWEEN = CURRENT_TILES + """
SELECT layer, zoom, ts, tile_col, tile_row, cells FROM current_tiles
WHERE ts BETWEEN TIMESTAMP '2012-01-01 00:00:00' AND TIMESTAMP '2012-12-31 23:59:59.999999'
"""

KEY_TO_EXTENT = CURRENT_TILES + """
SELECT DISTINCT c.layer, c.zoom, c.tile_col, c.tile_row,
       l.x0 + c.tile_col * l.tile_size * l.cell_width AS xmin,
       l.y0 - c.tile_row * l.tile_size * l.cell_height - l.tile_size * l.cell_height AS ymin,
       l.x0 + c.tile_col * l.tile_size * l.cell_width + l.tile_size * l.cell_width AS xmax,
       l.y0 - c.tile_row * l.tile_size * l.cell_height AS ymax
FROM current_tiles c JOIN layers l ON c.layer = l.layer AND c.zoom = l.zoom
"""

PROFILE_RAIN_DATES = """
WITH named AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS base FROM rain_files
  WHERE starts_with(path, 'file:/data/rain/mercator/') AND suffix(path, '.tif')
), digits AS (
  SELECT path, CASE WHEN regexp_extract(base, '3IMERG\\.([0-9]{8})', 1) <> ''
                    THEN regexp_extract(base, '3IMERG\\.([0-9]{8})', 1)
                    WHEN regexp_extract(base, '([0-9]{4})\\.([0-9]{2})\\.([0-9]{2})', 0) <> ''
                    THEN replace(regexp_extract(base, '([0-9]{4})\\.([0-9]{2})\\.([0-9]{2})', 0), '.', '')
               END AS d
  FROM named
), dated AS (
  SELECT CAST(try_strptime(d, '%Y%m%d') AS DATE) + INTERVAL 12 HOURS AS ts FROM digits
  WHERE try_strptime(d, '%Y%m%d') IS NOT NULL
)
SELECT min(ts) AS min_ts, max(ts) AS max_ts, count(*) AS n_files FROM dated
"""

FILTER_EXTENSION = "SELECT path, length FROM rain_files WHERE suffix(path, '.tif')"

SCAN_FILES = (
    "SELECT path, modificationTime, length, content FROM rain_files "
    "WHERE starts_with(path, 'file:/data/rain/raw/')"
)


def all_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "data_cells": DATA_CELLS,
        "total_max": TOTAL_MAX,
        "total_mean": TOTAL_MEAN,
        "sample_points": SAMPLE_POINTS,
        "point_series": POINT_SERIES,
        "point_monthly_max": POINT_MONTHLY_MAX,
        "point_monthly_mean": POINT_MONTHLY_MEAN,
        "where_contains": WHERE_CONTAINS,
        "month_start_day_index": MONTH_START_DAY_INDEX,
        "where_between": WHERE_BETWEEN,
        "key_to_extent": KEY_TO_EXTENT,
        "profile_rain_dates": PROFILE_RAIN_DATES,
        "filter_extension": FILTER_EXTENSION,
        "scan_files": SCAN_FILES,
    }
