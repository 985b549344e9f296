"""Streams read tables that are stored as folders of files, not only single files."""

from __future__ import annotations

import pytest

from gridfall import tables
from gridfall.plans.jobs import ingest_rain_layer
from gridfall.plans.layer_queries import zonal_series_mean
from gridfall.streaming.ingest_stream import stream_ingest_rain_files
from gridfall.streaming.zonal_stream import stream_zonal_series_mean


def _in_folders(spark, data_dir, out_dir):
    for name in ("rain_files", "rain_tiles", "layers", "zones"):
        tables.load(spark, data_dir, name).repartition(3).write.parquet(f"{out_dir}/{name}.parquet")
    return out_dir


def test_zonal_stream_of_a_folder(spark, sf_tiny, out_dir):
    got = stream_zonal_series_mean(spark, _in_folders(spark, sf_tiny, out_dir), f"{out_dir}/state").collect()
    want = zonal_series_mean(spark, sf_tiny).collect()
    assert want and [tuple(r)[:5] for r in got] == [tuple(r)[:5] for r in want]
    assert [r.mean_value for r in got] == pytest.approx([r.mean_value for r in want])


def test_ingest_stream_of_a_folder(spark, sf_tiny, out_dir):
    tiles = lambda df: {(r.run, r.ts, r.tile_col, r.tile_row): r.cells for r in df.collect()}
    got = tiles(stream_ingest_rain_files(spark, _in_folders(spark, sf_tiny, out_dir), f"{out_dir}/state"))
    want = tiles(ingest_rain_layer(spark, sf_tiny, out_dir=f"{out_dir}/whole"))
    assert want and got == want
