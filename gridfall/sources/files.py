"""Raw raster files: listing, dating, naming, validating and decoding.

A file frame has the columns of Spark's ``binaryFile`` source (``path,
modificationTime, length, content``). Everything up to decoding is a built-in column
expression; decoding runs the NumPy codec in Arrow batches on the executors, in one
pass per file, so bytes never travel to the driver.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridfall.functions import arrow, tiff
from gridfall.session import ship_package
from gridfall.sources.sinks import open_fs, read_bytes

#: Extensions of the raster files a file scan keeps by default (case-sensitive).
TIFF_EXT = ".tif"

SCENE_SCHEMA = (
    "path string, error string, crs string, xmin double, ymin double, xmax double, ymax double, "
    "cols int, rows int, cell_type string, nodata double, tags map<string,string>, "
    "bands array<array<double>>"
)


def scan_files(spark: SparkSession, uri: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """List files under ``uri`` (any Hadoop file-system URI) with their bytes.

    ``glob`` filters names (``pathGlobFilter``, case-sensitive) before any byte is read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(uri)


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """``path`` of every file under ``uri``, in any number of folders, without its bytes.

    Tasks list the folders: those on the first two levels are dealt to them one by one, so
    the driver holds no listing. For trees of very many small files."""
    ship_package(spark)

    def listed(recursive: bool):
        def run(batches):
            for batch in batches:
                for at, folder in zip(*[c.to_pylist() for c in batch.columns]):
                    if not folder:
                        yield pa.RecordBatch.from_pydict({"path": [at], "folder": [False]})
                        continue
                    fs, path = open_fs(at)
                    found = fs.get_file_info(pafs.FileSelector(path, recursive=recursive))
                    kept = [i for i in found if not recursive or i.type == pafs.FileType.File]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([at.removesuffix(path) + i.path for i in kept], pa.string()),
                         pa.array([i.type == pafs.FileType.Directory for i in kept], pa.bool_())], names=["path", "folder"])

        return run

    # A fixed number of partitions: by their bytes, paths would all go to one task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    level = spark.createDataFrame([(uri.rstrip("/"), True)], "path string, folder boolean").coalesce(1)
    for recursive in (False, False, True):
        level = level.mapInArrow(listed(recursive), level.schema).repartition(parts, "path")
    return level.select("path")


def under_prefix(files: DataFrame, prefix: str) -> DataFrame:
    """Rows whose path starts with ``prefix`` (case-sensitive; empty keeps all)."""
    return files if not prefix else files.where(F.col("path").startswith(prefix))


def filter_extension(files: DataFrame, ext: str = TIFF_EXT) -> DataFrame:
    """Rows whose path ends with ``ext``, compared case-sensitively; empty keeps all."""
    return files if not ext else files.where(F.col("path").endswith(ext))


def basename(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def date_in_name(path: Column) -> Column:
    """The day a file's basename names, at 12:00 (zone-free); NULL if it names none.

    The first ``3IMERG.YYYYMMDD`` wins, else the first ``YYYY.MM.DD``; folders never
    count, and digits that are not a calendar date give NULL.
    """
    name = basename(path)
    imerg = F.regexp_extract(name, r"3IMERG\.([0-9]{8})", 1)
    dotted = F.regexp_extract(name, r"([0-9]{4})\.([0-9]{2})\.([0-9]{2})", 0)
    digits = F.when(imerg != "", imerg).when(dotted != "", F.regexp_replace(dotted, r"\.", ""))
    day = F.try_to_date(digits, "yyyyMMdd")
    return F.when(
        day.isNotNull(),
        F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(12), F.lit(0), F.lit(0)),
    )


def date_from_path(files: DataFrame) -> DataFrame:
    ts = date_in_name(F.col("path"))
    return files.select(
        "path", ts.alias("ts"), F.when(ts.isNotNull(), F.lit("ok")).otherwise(F.lit("no_date")).alias("status")
    )


def output_name(files: DataFrame, data_name: str | None = "") -> DataFrame:
    """Stable output names of dated files: ``[data_name-]3IMERG.YYYYMMDD-<md5 of path>.tif``.

    The token depends only on the full source path, so reruns overwrite rather than
    duplicate, and two sources never share an output.
    """
    ts = date_in_name(F.col("path"))
    core = F.concat(F.lit("3IMERG."), F.date_format(ts, "yyyyMMdd"))
    stem = F.concat(F.lit(f"{data_name}-"), core) if data_name else core
    dated = files.select("path", ts.alias("ts"), stem.alias("stem")).where(F.col("ts").isNotNull())
    return dated.select(
        "path", "stem", F.concat(F.col("stem"), F.lit("-"), F.md5(F.col("path")), F.lit(".tif")).alias("out_name")
    )


_DECODED = ["error", "crs", "xmin", "ymin", "xmax", "ymax", "cols", "rows", "cell_type", "nodata", "tags", "bands"]


def _decode_batches(keep: list[str], source: str, with_cells: bool, nodata_override: float | None):
    def decode(value):
        content = value if source == "content" else read_bytes(value)
        try:
            raster = tiff.decode(content, with_cells=with_cells, nodata_override=nodata_override)
            if raster.xmin is None:
                raise tiff.TiffError("no georeferencing")
            return raster, None
        except (tiff.TiffError, ValueError, IndexError, KeyError, OverflowError, MemoryError) as exc:
            return None, f"{type(exc).__name__}: {exc}"

    def build(files: pa.RecordBatch, decoded: list) -> pa.RecordBatch:
        rec = {k: [None if r is None else getattr(r, k) for r, _ in decoded] for k in _DECODED[1:]}
        return pa.RecordBatch.from_arrays(
            [files.column(k) for k in keep]
            + [
                pa.array([error for _, error in decoded], pa.string()), pa.array(rec["crs"], pa.string()),
                *[pa.array(rec[k], pa.float64()) for k in ("xmin", "ymin", "xmax", "ymax")],
                pa.array(rec["cols"], pa.int32()), pa.array(rec["rows"], pa.int32()),
                pa.array(rec["cell_type"], pa.string()), pa.array(rec["nodata"], pa.float64()),
                arrow.tags_array(rec["tags"]), arrow.bands_array(rec["bands"]),
            ],
            names=keep + _DECODED,
        )

    def run(batches):
        """Decoded rasters leave as soon as they fill a batch, however many files came in one."""
        for batch in batches:
            start, decoded, size = 0, [], 0
            for n in range(batch.num_rows):
                decoded.append(decode(batch.column(source)[n].as_py()))
                raster = decoded[-1][0]
                size += sum(len(band) for band in raster.bands or []) if raster else 0
                if size >= arrow.BATCH_CELLS or n == batch.num_rows - 1:
                    yield build(batch.slice(start, n + 1 - start), decoded)
                    start, decoded, size = n + 1, [], 0

    return run


def decode_scenes(
    files: DataFrame, with_cells: bool = True, nodata_override: float | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Decode every file: ``keep`` input columns (default ``path``), the scene columns
    and ``error`` (NULL when the file decoded).

    Runs as one narrow ``mapInArrow`` stage over the scan; ``with_cells=False`` reads
    headers only and leaves ``bands`` empty. Files without a ``content`` column are read from
    their ``path``, one at a time.
    """
    keep = keep or ["path"]
    source = "content" if "content" in files.columns else "path"
    ship_package(files.sparkSession)
    out_schema = StructType([files.schema[k] for k in keep] + list(_parse_schema(SCENE_SCHEMA).fields)[1:])
    return files.select(*dict.fromkeys(keep + [source])).mapInArrow(
        _decode_batches(keep, source, with_cells, nodata_override), out_schema
    )


def _parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def dated_tiffs(files: DataFrame, ext: str = TIFF_EXT) -> DataFrame:
    """``.tif`` files whose name carries a date, with that ``ts``."""
    return filter_extension(files, ext).withColumn("ts", date_in_name(F.col("path"))).where(F.col("ts").isNotNull())


SCENE_COLUMNS = ["path", "ts", "crs", "xmin", "ymin", "xmax", "ymax", "cols", "rows", "cell_type", "nodata", "tags", "bands"]


def read_dated_scenes(files: DataFrame, with_cells: bool = True, nodata_override: float | None = None) -> DataFrame:
    """Decoded dated single-band rainfall scenes (see :data:`SCENE_COLUMNS`)."""
    decoded = decode_scenes(dated_tiffs(files), with_cells, nodata_override, keep=["path", "ts"])
    return decoded.where(F.col("error").isNull()).select(*SCENE_COLUMNS)


def checked_scenes(files: DataFrame, ext: str = TIFF_EXT) -> DataFrame:
    """Every file with its ``status``, and its scene where that is ``ok``, in one pass.

    The status is the first of ``not_tif``, ``no_date``, ``bad_tiff`` that applies, else
    ``ok``; only dated candidates are decoded. Columns: ``status, error`` and
    :data:`SCENE_COLUMNS`.
    """
    ts = date_in_name(F.col("path"))
    is_tif = F.col("path").endswith(ext)
    tagged = files.select(
        "path", F.when(is_tif & ts.isNotNull(), F.col("content")).alias("content"), ts.alias("ts"), is_tif.alias("is_tif")
    )
    status = (
        F.when(~F.col("is_tif"), F.lit("not_tif"))
        .when(F.col("ts").isNull(), F.lit("no_date"))
        .when(F.col("error").isNotNull(), F.lit("bad_tiff"))
        .otherwise(F.lit("ok"))
    )
    decoded = decode_scenes(tagged, keep=["path", "ts", "is_tif"]).withColumn("status", status)
    return decoded.select("status", F.when(F.col("status") == "bad_tiff", F.col("error")).alias("error"), *SCENE_COLUMNS)


def quarantine_status(files: DataFrame, ext: str = TIFF_EXT) -> DataFrame:
    """``path, status, ts, error`` of every file, see :func:`checked_scenes`."""
    return checked_scenes(files, ext).select("path", "status", "ts", "error")


def profile_rain_dates(files: DataFrame, prefix: str = "file:/data/rain/mercator/", ext: str = TIFF_EXT) -> DataFrame:
    """Exactly one row ``min_ts, max_ts, n_files`` over dated ``ext`` files under
    ``prefix``; content is never read, so no file is decoded."""
    dated = dated_tiffs(under_prefix(files.select("path"), prefix), ext)
    return dated.agg(F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"), F.count(F.lit(1)).alias("n_files"))


def set_nodata(files: DataFrame, nodata_value: float = -9999.9) -> DataFrame:
    """Decoded scenes whose NoData is replaced by ``nodata_value`` cast to the cell type:
    the new value masks cells, the file's old sentinel becomes an ordinary value."""
    return read_dated_scenes(files, nodata_override=nodata_value).select("path", "nodata", "bands")


MULTIBAND_COLUMNS = ["path", "crs", "xmin", "ymin", "xmax", "ymax", "cols", "rows", "cell_type", "nodata", "bands"]


def read_multiband_scenes(files: DataFrame) -> DataFrame:
    """Undated scenes of any band count from ``.TIF``/``.tif`` files, one array per band."""
    tifs = files.where(F.col("path").endswith(".TIF") | F.col("path").endswith(".tif"))
    return decode_scenes(tifs).where(F.col("error").isNull()).select(*MULTIBAND_COLUMNS)


#: Satellite band names and the file-name pattern ``<scene>_<band>.TIF``.
BAND_NAMES = ("B4", "B5", "BQA")
BAND_FILE_PATTERN = r"^([A-Za-z0-9]+)_(B4|B5|BQA)\.TIF$"


def read_band_files(files: DataFrame) -> DataFrame:
    """One decoded row per ``(scene_id, band)``; the latest file wins, then the smallest
    path. B4 and B5 treat 0 as NoData (from their tags); BQA has none. Columns
    ``scene_id, band, path, crs, xmin, ymax, cols, rows, cells, xmax, ymin``."""
    name = basename(F.col("path"))
    named = files.select(
        "path", "modificationTime", "content",
        F.regexp_extract(name, BAND_FILE_PATTERN, 1).alias("scene_id"),
        F.regexp_extract(name, BAND_FILE_PATTERN, 2).alias("band"),
    ).where(F.col("scene_id") != "")
    rows = decode_scenes(named, keep=["path", "modificationTime", "scene_id", "band"]).where(F.col("error").isNull())
    best = rows.groupBy("scene_id", "band").agg(
        F.min_by(
            F.struct("path", "crs", "xmin", "ymax", "cols", "rows", "xmax", "ymin", F.element_at("bands", 1).alias("cells")),
            F.struct((-F.unix_micros("modificationTime")).alias("t"), F.col("path").alias("p")),
        ).alias("w")
    )
    return best.select("scene_id", "band", "w.path", "w.crs", "w.xmin", "w.ymax", "w.cols", "w.rows", "w.cells", "w.xmax", "w.ymin")
