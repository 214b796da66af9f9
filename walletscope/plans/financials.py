"""Jobs over statement figures: panel, snapshot, subject tables, backfill, folder names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import financials as fin
from .workspace import Workspace


def financial_panel(spark: SparkSession, root: str) -> DataFrame:
    """Client-year panel in reporting currency and rand millions.

    Writes the panel and a copy without source notes.
    """
    ws = Workspace.for_root(spark, root)
    panel = ws.save(ws.panel, "financial_panel")
    ws.save(fin.split_columns(panel)["panel_without_sources"], "financial_panel_ml")
    return panel


def financial_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest-year statement row per client with a vintage flag."""
    return Workspace.for_root(spark, root).snapshot


def split_columns(spark: SparkSession, root: str) -> DataFrame:
    """Working-capital subject table of the panel; also writes income, geography and the panel copy."""
    ws = Workspace.for_root(spark, root)
    parts = fin.split_columns(ws.panel)
    for name in ("income", "geography", "panel_without_sources"):
        ws.save(parts[name], f"financials_{name}")
    return ws.save(parts["working_capital"], "financials_working_capital")


def backfill_panel(spark: SparkSession, root: str, year: int = 2025, snapshot: DataFrame | None = None,
                   allowed: DataFrame | None = None) -> DataFrame:
    """Panel with snapshot figures added as ``year`` rows for allow-listed clients lacking that year.

    ``snapshot`` has the columns of ``financial_snapshot``, which is the default.
    ``allowed`` lists clients by ``entity_name``; by default those whose
    snapshot figures are from ``year`` or the year before, so older ones never pass for it.
    """
    ws = Workspace.for_root(spark, root)
    snapshot = ws.snapshot if snapshot is None else snapshot
    if allowed is None:
        allowed = snapshot.where(F.col("fiscal_year").between(year - 1, year)).select("entity_name")
    return fin.backfill_panel(ws.panel, snapshot, allowed, year)


def canonicalize_entities(spark: SparkSession, root: str) -> DataFrame:
    """Report folders resolved to canonical client keys and display names."""
    i = Workspace.for_root(spark, root).inputs
    return fin.canonicalize_entities(i.report_files, i.entity_aliases)
