"""The streaming zonal series converges on the batch answer, across batches and a restart.

The tile log is split by write time into an early and a late file; the late one is
added only after the first run has stopped, so its rewrites must replace months that
were already emitted.
"""

from __future__ import annotations

import math
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from gridfall import tables
from gridfall.operators import tiles as T
from gridfall.operators import zonal as Z
from gridfall.sources import zones as ZS
from gridfall.streaming.zonal_stream import run_zonal_series_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5]
        assert (x[5] is None) == (y[5] is None)
        if x[5] is not None:
            assert math.isclose(x[5], y[5], rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_stream_matches_batch_after_restart(spark, which, request):
    data_dir = request.getfixturevalue(which)
    layers = tables.load(spark, data_dir, "layers")
    zones = tables.load(spark, data_dir, "zones")
    log = pq.read_table(os.path.join(data_dir, "rain_tiles.parquet")).to_pandas()
    log = log.sort_values("written_at", kind="stable")
    half = len(log) // 2
    src = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-state-")
    schema = pq.read_schema(os.path.join(data_dir, "rain_tiles.parquet"))
    import pyarrow as pa

    pq.write_table(pa.Table.from_pandas(log.iloc[:half], schema=schema, preserve_index=False), f"{src}/tiles-0.parquet")
    run_zonal_series_stream(spark, src, layers, zones, root, tiles_glob="tiles-*.parquet")
    time.sleep(1.1)
    pq.write_table(pa.Table.from_pandas(log.iloc[half:], schema=schema, preserve_index=False), f"{src}/tiles-1.parquet")
    streamed = run_zonal_series_stream(spark, src, layers, zones, root, tiles_glob="tiles-*.parquet")

    current = T.merge_tile_rewrites(tables.load(spark, data_dir, "rain_tiles"), layers)
    masks = Z.zone_masks(Z.cells_in_zones(zones, ZS.read_zones(zones), layers), layers)
    batch = Z.zonal_series_mean(Z.monthly_summaries(current), Z.zone_spans(masks, layers))
    _same(_rows(streamed), _rows(batch.select(*streamed.columns)))
