"""Portfolio views over the learned-model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import comparison as cmp
from ..operators import portfolio as pf
from .workspace import Workspace


def client_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Summed flow, wallet and gap over valid targets per predicted client."""
    return Workspace.for_root(spark, root).rollup


def pillar_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Predicted share and gap per client and pillar."""
    return Workspace.for_root(spark, root).pillar_rollup


def top_opportunities(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` clients with the largest predicted gap."""
    return pf.top_opportunities(Workspace.for_root(spark, root).rollup, n)


def lead_pillar(spark: SparkSession, root: str) -> DataFrame:
    """Per client, the pillar with the largest predicted gap."""
    return pf.lead_pillar(Workspace.for_root(spark, root).predictions)


def gap_driver(spark: SparkSession, root: str) -> DataFrame:
    """Per client, the total predicted gap and its largest target."""
    return pf.gap_driver(Workspace.for_root(spark, root).predictions)


def portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline portfolio numbers."""
    ws = Workspace.for_root(spark, root)
    return pf.portfolio_kpis(ws.rollup, ws.model, ws.predictions)


def whitespace_matrix(spark: SparkSession, root: str, floor: float = 75.0) -> DataFrame:
    """Unclaimed share per client and pillar for the whitespace map."""
    return pf.whitespace_matrix(Workspace.for_root(spark, root).pillar_rollup, floor)


def client_profile(spark: SparkSession, root: str) -> DataFrame:
    """Learned and top-down estimates side by side per predicted client."""
    ws = Workspace.for_root(spark, root)
    return pf.client_profile(ws.rollup, ws.model, ws.anomalies, ws.sections)


def format_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Predicted gaps as short rand text."""
    return pf.format_amounts(Workspace.for_root(spark, root).predictions)


def client_narratives(spark: SparkSession, root: str) -> DataFrame:
    """A short generated sentence per client summarising its predicted gaps."""
    return pf.client_narratives(Workspace.for_root(spark, root).predictions)


def model_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Where the learned and the top-down model disagree, per client and pillar."""
    ws = Workspace.for_root(spark, root)
    return cmp.model_disagreement(ws.pillar_rollup, ws.model)


def sector_summary(spark: SparkSession, root: str) -> DataFrame:
    """Captured share of wallet per sector and reliability tier."""
    ws = Workspace.for_root(spark, root)
    return cmp.sector_summary(ws.model, ws.rollup)
