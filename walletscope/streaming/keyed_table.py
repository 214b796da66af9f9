"""A table of sums per key that grows by what each micro-batch adds.

Each batch writes its own sums to its own partition (overwritten if the batch is
repeated after a failure, so repeats are harmless). The current table adds them
up. So that this stays cheap however long a stream runs, every
``FOLD_EVERY`` batches all sums so far are folded into one set of totals, and readers
start from the latest finished totals. A batch costs as much as the keys it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrivals import exists

FOLD_EVERY = 50


def add_batch(sums: DataFrame, batch_id: int, path: str, keys: list[str]) -> None:
    """Add a batch's ``sums`` (``keys`` and numeric columns) to the table under ``path``."""
    sums.write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")
    if (batch_id + 1) % FOLD_EVERY == 0:
        totals = current(sums.sparkSession, path, keys, batch_id)
        totals.write.mode("overwrite").parquet(f"{path}/totals/through={batch_id}")


def _latest_totals(spark: SparkSession, path: str, before: int | None) -> int | None:
    """Number of the last batch in the latest finished totals, of those before batch ``before``."""
    if not exists(spark, f"{path}/totals"):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/totals")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = [int(f.getPath().getName().split("=")[1]) for f in fs.listStatus(folder) if fs.exists(f.getPath().suffix("/_SUCCESS"))]
    return max((n for n in finished if before is None or n < before), default=None)


def current(spark: SparkSession, path: str, keys: list[str], through: int | None = None) -> DataFrame:
    """One row per key with its sums over all batches, or over those up to ``through``."""
    changes = spark.read.parquet(f"{path}/changes")
    columns = [c for c in changes.columns if c != "batch_id"]
    if through is not None:
        changes = changes.where(F.col("batch_id") <= through)
    folded = _latest_totals(spark, path, through)
    if folded is not None:
        totals = spark.read.parquet(f"{path}/totals/through={folded}")
        changes = changes.where(F.col("batch_id") > folded).select(*columns).unionByName(totals)
    return changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns if c not in keys])
