"""Streaming sources: ledgers landing as Parquet files in arrival order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import SCHEMAS

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_splits(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Let tasks read at most ``size`` of files at once, while ledgers are landed and their streams run.

    A shuffle to more than 200 partitions holds all rows of a split in memory, so
    that large splits would take a task more memory for a larger ledger.
    """
    before = spark.conf.get(SPLIT_BYTES)
    spark.conf.set(SPLIT_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(SPLIT_BYTES, before)


def ledger_stream(spark: SparkSession, landing_dir: str, ledger: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of ``ledger`` files landing in ``landing_dir``, under the declared schema.

    Files are taken oldest first, so rows arrive in landing order.
    """
    reader = spark.readStream.schema(SCHEMAS[ledger]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
