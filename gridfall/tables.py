"""Loading the catalog's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables of a gridfall catalog folder, one Parquet dataset each.
TABLES = ("rain_files", "band_files", "layers", "rain_tiles", "zones", "points", "color_ramps")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream(spark: SparkSession, folder: str, pattern: str, max_files: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` whose name matches ``pattern``, as a stream.

    A table may be one file or a folder of files, as Spark writes it. Each micro-batch takes up
    to ``max_files`` files, or about 1 GB if that is None."""
    # A path with a pattern may name files; a plain one must be a folder for streams.
    path = f"{folder.rstrip('/')}/{pattern.replace('.', '[.]')}"
    limit = ("maxBytesPerTrigger", 1 << 30) if max_files is None else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(spark.read.parquet(path).schema).option(*limit).parquet(path)
