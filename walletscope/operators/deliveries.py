"""What changed between two full deliveries of a ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cleaning import row_marks


def ledger_changes(before: DataFrame, after: DataFrame, amount_col: str, date_col: str = "date") -> DataFrame:
    """Per month with any change: rows in each delivery, rows added and removed, and their money.

    Rows are equal if all columns are, NULLs too, and repeats count: a row held three times
    before and five times now was added twice. Rows are grouped by their ``row_marks``, after counting
    repeats where they are read, so neither a large client nor a row with many repeats makes a task slow,
    and only the month, the money and the marks of a row are shuffled.
    """
    both = before.withColumn("_side", F.lit(0)).unionByName(after.withColumn("_side", F.lit(1)))
    month, money = F.trunc(F.col(f"`{date_col}`"), "month").alias("month"), F.coalesce(F.col(f"`{amount_col}`"), F.lit(0.0)).alias("_money")
    counts = both.select("_side", month, money, *row_marks(before)).groupBy("month", "_money", "_mark0", "_mark1").agg(F.count_if(F.col("_side") == 0).alias("_before"), F.count_if(F.col("_side") == 1).alias("_after"))
    added, removed = (F.greatest(F.col(a) - F.col(b), F.lit(0)) for a, b in (("_after", "_before"), ("_before", "_after")))
    money = F.col("_money")
    months = counts.groupBy("month").agg(
        F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
        F.sum(added).alias("rows_added"), F.sum(removed).alias("rows_removed"),
        F.sum(F.when(added > 0, money * added).otherwise(0.0)).alias("zar_added"),
        F.sum(F.when(removed > 0, money * removed).otherwise(0.0)).alias("zar_removed"),
    )
    return months.where("rows_added + rows_removed > 0")
