"""Session construction and shared-storage locations for job outputs."""

from __future__ import annotations

import hashlib
import os
import uuid
import weakref

from pyspark.sql import SparkSession

#: Settings every gridfall session wants: adaptive execution (runtime broadcast
#: conversion, partition coalescing, skew-join splitting), a zone-free clock, and
#: small Parquet batches because one 32x32 tile row is 8 KiB and a 512x512 one 2 MiB.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Most bytes of rows that a Python worker gets at once. Rasters grow when they are decoded or
#: copied, so this bounds a worker's memory; sessions that set a limit of their own keep it.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str | None = None, app_name: str = "gridfall", **conf: str) -> SparkSession:
    """Create (or reuse) a session with gridfall's defaults; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Jobs that write files (layers, quarantines, GeoTIFFs) default to this place, so
    every executor sees the same storage. The directory is ``spark.checkpoint.dir``, which
    stays the same between sessions, or else the one given to
    ``SparkContext.setCheckpointDir``; a session without one must pass explicit output
    folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared output folder: set spark.checkpoint.dir or pass an explicit out_dir"
        )
    root = root.rstrip("/")
    return "/".join([root, "gridfall", *parts]) if parts else root + "/gridfall"


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of a job over one catalog folder, the same on every run: for streams, which
    resume, and for stored catalogs, which keep versions."""
    return shared_dir(spark, f"{job}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new folder for one run of a job, so that results of earlier runs stay readable."""
    return f"{job_root(spark, job, data_dir)}/{uuid.uuid4().hex}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so that Python code on an executor can open the path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def ensure_dir(path: str) -> None:
    os.makedirs(local_path(path), exist_ok=True)


#: Contexts that have the package already.
_SHIPPED: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make ``gridfall`` importable by Python workers (Arrow batches run its codecs).

    Zips the installed package once per SparkContext and registers it with
    ``addPyFile``, which Spark distributes to every executor. Also bounds the batches that
    the workers get, see :data:`BATCH_BYTES`.
    """
    import tempfile
    import zipfile

    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)

    sc = spark.sparkContext
    if sc in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zdir = tempfile.mkdtemp(prefix="gridfall-pkg-")
    zpath = os.path.join(zdir, "gridfall.zip")
    with zipfile.ZipFile(zpath, "w") as z:
        for root, _, names in os.walk(pkg_dir):
            for n in names:
                if n.endswith(".py") or n.endswith(".sql"):
                    full = os.path.join(root, n)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(sc)
