"""Ledger cleaning.

Two cleaning orders exist and both are kept on purpose:

* *silver* (``clean_silver``): drop exact duplicate rows first, then drop
  ``memo`` and upper-case ``currency``. Rows that differ only in currency
  case or memo both survive.
* *normalised* (``normalize_ledger``): upper-case ``currency`` first, then
  drop exact duplicates, keeping ``memo``. Rows differing only in currency
  case collapse.

Deduplication compares every column with NULLs equal and never uses the
record id, which is reused by different rows. It hashes whole rows, so a
client holding a large share of rows does not skew the shuffle. Jobs that
need few columns name them: the others are then compared by ``row_marks``, so
only the columns in use and 16 bytes a row are held and shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import round_half_even


def row_marks(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of all columns, ``_mark0`` and ``_mark1``; equal rows have equal marks, NULLs included.

    Of a billion different rows, two share both marks with a probability below 1e-20.
    """
    cells = [x for c in df.columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return [F.xxhash64(F.lit(i), *cells).alias(f"_mark{i}") for i in range(2)]


def dedup_exact(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows equal to another row in every column (NULLs equal); with ``columns``, return only these."""
    if columns is None:
        return df.dropDuplicates()
    # Dealt out before grouping: a partial one would hold all rows of a file split, and spill, to drop few.
    return df.select(*columns, *row_marks(df)).repartition("_mark0").dropDuplicates().select(*columns)


def upper_currency(df: DataFrame) -> DataFrame:
    if "currency" in df.columns:
        return df.withColumn("currency", F.upper("currency"))
    return df


def clean_silver(ledger: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Bronze to silver: dedup, then drop ``memo``, then upper-case ``currency``; all columns or those named."""
    out = dedup_exact(ledger, columns)
    if "memo" in out.columns:
        out = out.drop("memo")
    return upper_currency(out)


def normalize_ledger(ledger: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Upper-case ``currency`` (where present), then drop exact duplicates; all columns or those named."""
    return dedup_exact(upper_currency(ledger), columns)


def trailing_window(df: DataFrame, start: dt.date, end: dt.date, date_col: str = "date") -> DataFrame:
    """Rows dated within ``[start, end]``."""
    return df.filter(F.col(date_col).between(F.lit(start), F.lit(end)))


def cleaning_audit(payment_legs: DataFrame, base_currency: str = "ZAR") -> DataFrame:
    """Audit of ``normalize_ledger`` on the payment ledger, as one row.

    Two global aggregates, one over the raw rows and one over the normalised
    rows; the spelling sets they collect are bounded by the number of
    distinct currency spellings, not by rows. Their one-row results are
    joined to form the audit row.
    """
    raw = payment_legs.agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        F.array_sort(F.collect_set("currency")).alias("spellings_before"),
    ).withColumn("_k", F.lit(1))
    clean = normalize_ledger(payment_legs, ["currency"]).agg(
        F.count(F.lit(1)).cast("bigint").alias("clean_rows"),
        F.array_sort(F.collect_set("currency")).alias("spellings_after"),
        F.count_if(F.col("currency").isNull() | (F.col("currency") != base_currency)).cast("bigint").alias("non_base_rows"),
    ).withColumn("_k", F.lit(1))
    j = raw.join(F.broadcast(clean), "_k")
    return j.select(
        "raw_rows",
        "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("dropped_rows"),
        F.when(
            F.col("raw_rows") > 0,
            round_half_even(F.lit(100.0) * (F.col("raw_rows") - F.col("clean_rows")) / F.col("raw_rows"), 4),
        ).otherwise(F.lit(0.0)).alias("dropped_pct"),
        "spellings_before",
        "spellings_after",
        "non_base_rows",
    )
