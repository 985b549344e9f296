"""File sinks that run on the executors.

Each task writes its own rows to deterministic paths: bytes go to a hidden temporary
name in the target folder and are then moved over the final name, so a retried or
speculative task leaves no partial file and a rerun replaces instead of duplicating.
Paths may be any URI that ``pyarrow.fs`` opens (local, HDFS, S3, ...).
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from gridfall.functions import arrow, tiff
from gridfall.session import ship_package


def open_fs(uri: str):
    """The file system and path of a URI; ``file:`` URIs and bare paths are local."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def write_bytes_atomically(uri: str, data: bytes) -> int:
    """Write ``data`` to ``uri`` via a temporary sibling and a move; returns the size."""
    fs, path = open_fs(uri)
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{path.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        out.write(data)
    fs.move(tmp, path)
    return len(data)


def read_bytes(uri: str) -> bytes:
    fs, path = open_fs(uri)
    with fs.open_input_stream(path) as f:
        return f.read()


class FileBytes:
    """A file whose slices are read when asked for, for decoders that need only parts of it."""

    def __init__(self, uri: str):
        fs, path = open_fs(uri)
        self._file = fs.open_input_file(path)
        self._size = self._file.size()

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, part: slice) -> bytes:
        start, stop, _ = part.indices(self._size)
        return self._file.read_at(max(0, stop - start), start)

    def __enter__(self) -> FileBytes:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()


def raster_writer(rasters: DataFrame, rows: int = 64) -> DataFrameWriter:
    """A writer of Parquet files with at most ``rows`` rows in a row group.

    Readers take up thousands of rows at once, but none across row groups. So this bounds the
    memory that reading the rasters needs, whatever the reader's settings."""
    return rasters.write.option("parquet.block.row.count.limit", rows)


def write_files(frame: DataFrame, path_col: str, bytes_col: str, key_cols: list[str]) -> DataFrame:
    """Write each row's ``bytes_col`` to ``path_col``; returns ``key_cols, path, n_bytes``.

    Lazy like any DataFrame: files are written when the manifest is computed.
    """
    ship_package(frame.sparkSession)
    sel = frame.select(*key_cols, F.col(path_col).alias("path"), F.col(bytes_col).alias("_bytes"))
    schema = sel.drop("_bytes").schema.add("n_bytes", "long")
    keys = [*key_cols, "path"]

    def run(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            blobs = batch.column("_bytes").to_pylist()
            sizes = [write_bytes_atomically(p, b) for p, b in zip(paths, blobs)]
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in keys] + [pa.array(sizes, pa.int64())], names=keys + ["n_bytes"])

    return sel.mapInArrow(run, schema)


def encode_geotiffs(scenes: DataFrame, key_cols: list[str]) -> DataFrame:
    """``key_cols + tiff`` with each scene encoded as a deflate GeoTIFF.

    Scenes need ``crs, xmin, ymax, cols, rows, cell_type, nodata, bands`` and optionally
    ``tags``; the cell size is the extent divided by the grid (``xmax``/``ymin`` or
    ``cell_width``/``cell_height``).
    """
    ship_package(scenes.sparkSession)
    cols = set(scenes.columns)
    cw = F.col("cell_width") if "cell_width" in cols else (F.col("xmax") - F.col("xmin")) / F.col("cols")
    ch = F.col("cell_height") if "cell_height" in cols else (F.col("ymax") - F.col("ymin")) / F.col("rows")
    tags = F.col("tags") if "tags" in cols else F.create_map().cast("map<string,string>")
    # Encoder inputs under private names, so key columns may repeat any of them.
    fields = {"crs": F.col("crs"), "xmin": F.col("xmin"), "ymax": F.col("ymax"), "sx": cw, "sy": ch,
              "cols": F.col("cols"), "rows": F.col("rows"), "cell_type": F.col("cell_type"),
              "nodata": F.col("nodata"), "tags": tags, "bands": F.col("bands")}
    frame = scenes.select(*key_cols, *[c.alias(f"_{k}") for k, c in fields.items()])
    schema = frame.select(*key_cols).schema.add("tiff", "binary")

    def run(batches):
        for batch in batches:
            d = {k: batch.column(f"_{k}").to_pylist() for k in ("crs", "xmin", "ymax", "sx", "sy", "cols", "rows", "cell_type", "nodata", "tags")}
            bands = batch.column("_bands")
            out = []
            for i in range(batch.num_rows):
                arrs = arrow.numpy_rows(bands[i].values) if bands[i].is_valid else []
                r = tiff.Raster(
                    cols=d["cols"][i], rows=d["rows"][i], bands=arrs, cell_type=d["cell_type"][i] or "float64",
                    crs=d["crs"][i], xmin=d["xmin"][i], ymax=d["ymax"][i], scale_x=d["sx"][i], scale_y=d["sy"][i],
                    nodata=d["nodata"][i], tags=dict(d["tags"][i] or []),
                )
                out.append(tiff.encode(r))
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in key_cols] + [pa.array(out, pa.binary())], names=key_cols + ["tiff"])

    return frame.mapInArrow(run, schema)
