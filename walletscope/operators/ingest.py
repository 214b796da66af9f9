"""Landing raw ledgers: required-field validation and quarantine split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_required(df: DataFrame, required) -> Column:
    """True when any required field is NULL or, for text fields, the empty string."""
    types = dict(df.dtypes)
    cond = F.lit(False)
    for c in required:
        miss = F.col(c).isNull()
        if types[c] == "string":
            miss = miss | (F.col(c) == "")
        cond = cond | miss
    return cond


def split_rejected(df: DataFrame, required) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: rows with every required field present, and the rest."""
    flagged = df.withColumn("_rejected", missing_required(df, required))
    accepted = flagged.filter(~F.col("_rejected")).drop("_rejected")
    rejected = flagged.filter(F.col("_rejected")).drop("_rejected")
    return accepted, rejected


def load_counts(ledger: str, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row: rows read, rejected and loaded for ``ledger``, counted in the landed tables."""
    count = F.count("*").alias("n")
    loaded = accepted.agg(count).select("n", F.lit(0).cast("long").alias("bad"))
    refused = rejected.agg(count).select(F.lit(0).cast("long").alias("n"), F.col("n").alias("bad"))
    return loaded.union(refused).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).select(
        F.lit(ledger).alias("ledger"),
        (F.col("n") + F.col("bad")).alias("rows_read"),
        F.col("bad").alias("rows_rejected"),
        F.col("n").alias("rows_loaded"),
    )
