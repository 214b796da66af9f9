"""The distinct rows a stream has taken so far, kept as a table instead of as operator state.

Every micro-batch stores the rows that no earlier batch held in a partition of its own.
An exact repeat carries the load time of its first copy, so a batch is compared only
with stored rows loaded between its own earliest and latest row. The scan skips all other files by
their statistics: where rows arrive in load order, it reads next to nothing, and
where they do not, the result is the same. Rows are dealt out to as many tasks as their
number asks for, so a larger batch takes more tasks, not more memory in each.

A batch that is repeated after a failure sees the same earlier batches and overwrites its own
partition, so it takes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

LOADED = "_loaded_micros"
STORED = "_stored"
#: Rows that one task compares.
ROWS_PER_TASK = 100_000


def exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def take_new(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store and return the distinct rows of ``batch`` that no earlier batch under ``path`` held.

    All columns are compared and NULLs are equal. Rows without ``loaded_at`` are
    compared with all stored rows that lack it too.
    """
    spark, columns = batch.sparkSession, batch.columns
    schema = StructType([*batch.schema.fields]).add(LOADED, LongType())
    size, first, last = batch.agg(F.count("*"), F.unix_micros(F.min("loaded_at")), F.unix_micros(F.max("loaded_at"))).first()
    rows = batch.withColumn(STORED, F.lit(False))
    if batch_id > 0 and exists(spark, path):
        stored = spark.read.schema(StructType([*schema.fields]).add("batch_id", LongType())).parquet(path)
        near = F.col(LOADED).isNull() if first is None else F.col(LOADED).between(first, last) | F.col(LOADED).isNull()
        earlier = stored.where((F.col("batch_id") < batch_id) & near)
        size += earlier.count()
        rows = rows.unionByName(earlier.select(*columns, F.lit(True).alias(STORED)))
    # Dealt out before any grouping: a partial one would hold all rows of a file split.
    dealt = rows.repartition(1 + size // ROWS_PER_TASK, *columns)
    new = dealt.groupBy(*columns).agg(F.max(STORED).alias(STORED)).where(~F.col(STORED))
    rows = new.select(*columns, F.unix_micros("loaded_at").alias(LOADED))
    target = f"{path}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target).select(*columns)
