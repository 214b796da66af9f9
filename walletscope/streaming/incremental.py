"""Incremental merge of newly loaded payment legs into the gold transactional table.

The table folder holds two partitioned tables:

* ``silver/batch=<n>/load_month=<m>``: the rows first seen in batch ``n``,
* ``gold/batch=<n>``: the whole gold table as of batch ``n``.

Applying batch ``n`` reads only batches before ``n``: new rows are those
not seen before (an anti-join on every column, restricted to the load
months present in the batch, since an exact repeat shares its load time);
their per-key contributions are added to gold as of the previous batch and
the result is written as batch ``n``. Re-applying a batch, or replaying it
after a crash, rewrites the same partitions with the same content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import flows
from ..sources import checkpoint_dir

GOLD_COLUMNS = ["entity_name", "year", "collections", "supplier_payments"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _before(spark: SparkSession, path: str, batch: int) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    df = spark.read.parquet(path)
    return df.filter(F.col("batch") < batch)


def current_gold(spark: SparkSession, table_dir: str) -> DataFrame:
    """The gold table as of the latest applied batch."""
    gold = spark.read.parquet(os.path.join(table_dir, "gold"))
    last = gold.agg(F.max("batch").alias("batch"))
    return gold.join(F.broadcast(last), "batch").select(*GOLD_COLUMNS)


def apply_batch(spark: SparkSession, table_dir: str, batch: int, legs: DataFrame, windows: DataFrame) -> None:
    """Merge payment legs ``legs`` as batch number ``batch`` (idempotent)."""
    checkpoint_dir(spark)
    cols = legs.columns
    rows = legs.dropDuplicates().withColumn("load_month", F.trunc("loaded_at", "month"))
    silver_path = os.path.join(table_dir, "silver")
    gold_path = os.path.join(table_dir, "gold")

    seen = _before(spark, silver_path, batch)
    if seen is not None:
        months = rows.select("load_month").distinct()
        seen = seen.join(months, "load_month", "left_semi").drop("batch")
        cond = [rows[c].eqNullSafe(seen[c]) for c in cols + ["load_month"]]
        rows = rows.join(seen, cond, "left_anti")
    new = rows.checkpoint(eager=True)
    new.write.mode("overwrite").partitionBy("load_month").parquet(os.path.join(silver_path, f"batch={batch}"))

    contrib = flows.gold_transactional(new.drop("load_month"), windows)
    prev = _before(spark, gold_path, batch)
    if prev is None:
        merged = contrib
    else:
        last = prev.agg(F.max("batch").alias("batch"))
        base = prev.join(F.broadcast(last), "batch").select(*GOLD_COLUMNS)
        j = base.alias("b").join(contrib.alias("c"), ["entity_name", "year"], "full_outer")
        merged = j.select(
            "entity_name", "year",
            (F.coalesce(F.col("b.collections"), F.lit(0.0)) + F.coalesce(F.col("c.collections"), F.lit(0.0))).alias("collections"),
            (F.coalesce(F.col("b.supplier_payments"), F.lit(0.0)) + F.coalesce(F.col("c.supplier_payments"), F.lit(0.0)))
            .alias("supplier_payments"),
        )
    merged.select(*GOLD_COLUMNS).write.mode("overwrite").parquet(os.path.join(gold_path, f"batch={batch}"))
