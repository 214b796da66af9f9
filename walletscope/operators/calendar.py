"""Fiscal calendars: year-end windows and assigning ledger activity to them.

A client's fiscal year ``y`` with year end ``E`` covers ``[E - 1 year + 1 day, E]``.
Windows may overlap by a day when a year end is misstated; activity in the
overlap belongs to both years, on purpose, as it does in the statements.

Assigning rows to windows is an interval join. It is done on pre-aggregated
daily activity (client x date), never on raw ledger rows, so the join input
is bounded by clients x calendar days whatever the ledger size, and a client
holding a large share of the ledger cannot skew it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse_year_end
from .financials import with_entity_name

CALENDAR_COLUMNS = ("entity_name", "fiscal_year", "fiscal_year_end")


def statement_calendar(figures: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct ``(entity_name, fiscal_year, fiscal_year_end)`` stated in the figures."""
    named = with_entity_name(figures.select("canonical", "fiscal_year", "fiscal_year_end"), aliases)
    return named.select(*CALENDAR_COLUMNS).distinct()


def merge_calendar(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Add fallback rows for (client, year) pairs the primary calendar lacks.

    A primary row with a NULL year end still counts as present.
    """
    missing = [c for c in CALENDAR_COLUMNS if c not in fallback.columns]
    if missing:
        raise ValueError(f"fallback calendar lacks columns {missing}")
    extra = fallback.select(*CALENDAR_COLUMNS).join(
        primary.select("entity_name", "fiscal_year").distinct(), ["entity_name", "fiscal_year"], "left_anti"
    )
    return primary.select(*CALENDAR_COLUMNS).unionByName(extra)


def windows_from_calendar(calendar: DataFrame) -> DataFrame:
    """Parse year ends into ``[window_start, window_end]``; unparseable ends give no window."""
    parsed = calendar.select(
        "entity_name", "fiscal_year", parse_year_end("fiscal_year_end").alias("window_end")
    ).filter(F.col("window_end").isNotNull())
    return parsed.select(
        "entity_name",
        "fiscal_year",
        F.date_add(F.add_months("window_end", -12), 1).alias("window_start"),
        "window_end",
    ).distinct()


def fiscal_windows(figures: DataFrame, aliases: DataFrame, fallback: DataFrame) -> DataFrame:
    """Fiscal-year windows per client from statement year ends, gaps filled by the fallback."""
    calendar = merge_calendar(statement_calendar(figures, aliases), fallback)
    return windows_from_calendar(calendar)


def clip_windows(windows: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Clip windows to ``[lo, hi]``; drop windows wholly outside.

    ``partial_window`` marks a clipped end; ``window_days`` counts days inclusive.
    """
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    kept = windows.filter((F.col("window_end") >= lo_c) & (F.col("window_start") <= hi_c))
    clipped = kept.select(
        "entity_name",
        "fiscal_year",
        F.greatest("window_start", lo_c).alias("window_start"),
        F.least("window_end", hi_c).alias("window_end"),
        ((F.col("window_start") < lo_c) | (F.col("window_end") > hi_c)).alias("partial_window"),
    )
    return clipped.withColumn(
        "window_days", (F.datediff("window_end", "window_start") + 1).cast("int")
    )


def assign_fiscal_year(activity: DataFrame, windows: DataFrame, date_col: str = "date") -> DataFrame:
    """Attach every containing window to each activity row (interval join on client).

    A row inside two overlapping windows appears twice; a row in none is
    dropped. ``activity`` should already be aggregated to client x date.
    """
    w = windows.select(
        F.col("entity_name").alias("_w_entity"),
        "fiscal_year",
        "window_start",
        "window_end",
        *[c for c in ("partial_window", "window_days") if c in windows.columns],
    )
    cond = (activity["entity_name"] == w["_w_entity"]) & activity[date_col].between(
        w["window_start"], w["window_end"]
    )
    return activity.join(w, cond, "inner").drop("_w_entity")
