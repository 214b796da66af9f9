"""Writing result tables and locating the shared working folder.

Result tables go under a *warehouse* folder. It is taken from the session
setting ``spark.walletscope.warehouse`` when present, else it is a folder
inside the cluster's shared checkpoint directory (``spark.checkpoint.dir``).
Only a local-mode session without either setting gets a fresh temporary
folder, so tests and laptops work without configuration.

Each write of a result table makes a new version in a folder of its own. A
version that newer ones have replaced is removed once its readers had time to
finish: ``spark.walletscope.retain.hours`` after it was replaced (24 by default). Only versions that
this process wrote are removed; those of earlier runs stay until you delete them.
"""

from __future__ import annotations

import os
import tempfile
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.walletscope.warehouse"
VERSION = "version-"
RETAIN_CONF = "spark.walletscope.retain.hours"
KEPT_VERSIONS = 2
#: Versions written by this process, oldest first: their paths and when they were finished.
_written: dict[str, list[tuple[str, float]]] = {}
_written_lock = threading.Lock()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="walletscope-ckpt-"))
    return sc.getCheckpointDir()


def warehouse(spark: SparkSession) -> str:
    """Folder under which result tables are written."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    path = os.path.join(checkpoint_dir(spark), "walletscope-warehouse")
    spark.conf.set(WAREHOUSE_CONF, path)
    return path


def table_location(spark: SparkSession, name: str) -> str:
    return os.path.join(warehouse(spark), name)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: tuple = (),
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` as a table; reruns overwrite by default. ``options`` go to Spark's writer."""
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if fmt == "csv":
        # Keep values exactly: padding, quotes, line breaks and fractions of a second.
        writer = (
            writer.option("header", True)
            .option("quoteAll", True)
            .option("escape", '"')
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def save_and_reload(df: DataFrame, name: str, partition_by: tuple = ()) -> DataFrame:
    """Publish ``df`` as a new version of result table ``name`` and return it read back.

    Every version has a folder of its own, so jobs that still read an older
    one are not disturbed; a version counts once its write has been
    committed. Reading the written table back cuts the lineage, so later steps
    start from stored files rather than recomputing the whole plan.
    """
    spark = df.sparkSession
    path = f"{table_location(spark, name)}/{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write_table(df, path, mode="errorifexists", partition_by=partition_by)
    with _written_lock:
        _written.setdefault(table_location(spark, name), []).append((path, time.time()))
    expire_versions(spark, name)
    return spark.read.parquet(path)


def expire_versions(spark: SparkSession, name: str) -> list[str]:
    """Remove this process's versions of a table that were replaced long enough ago; returns their paths."""
    replaced_before = time.time() - 3600 * float(spark.conf.get(RETAIN_CONF, "24"))
    with _written_lock:
        log = _written.get(table_location(spark, name), [])
        # A version is replaced when the next one is finished.
        old = [path for (path, _), (_, replaced) in zip(log[:-KEPT_VERSIONS], log[1:]) if replaced <= replaced_before]
        log[:] = [entry for entry in log if entry[0] not in old]
    for path in old:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return old


def published(spark: SparkSession, name: str) -> DataFrame | None:
    """The latest committed version of result table ``name``, or None if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_location(spark, name))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    done = [str(f.getPath().toString()) for f in fs.listStatus(folder) if f.getPath().getName().startswith(VERSION) and fs.exists(f.getPath().suffix("/_SUCCESS"))]
    return spark.read.parquet(max(done)) if done else None
