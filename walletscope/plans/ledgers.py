"""Ledger jobs: bronze landing, silver, gold, pillar spend and flow summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LEDGERS
from ..operators import cleaning as cl
from ..operators import flows
from ..operators import ingest
from ..sources import REQUIRED_LEDGER_FIELDS, SCHEMAS, conform, table_path
from .workspace import Workspace


def ingest_raw_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Land the three raw ledgers as bronze tables, quarantining rows missing a required field.

    Columns are checked against the declared schema before any row is read.
    Bronze keeps accepted rows exactly as read; reruns overwrite bronze and
    quarantine. Returns one load-count row per ledger.
    """
    ws = Workspace.for_root(spark, root)
    counts = []
    for spec in LEDGERS:
        raw = conform(spark.read.parquet(table_path(root, spec.name)), SCHEMAS[spec.name], spec.name)
        required = REQUIRED_LEDGER_FIELDS[spec.name]
        accepted, rejected = ingest.split_rejected(raw, required)
        bronze = ws.save(accepted, f"bronze/{spec.name}")
        # Missing fields show in the files' statistics, so this skips all parts without any.
        quarantine = ws.save(rejected.withColumn("ledger", F.lit(spec.name)), f"quarantine/{spec.name}")
        counts.append(ingest.load_counts(spec.name, bronze, quarantine))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def silver_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Bronze to silver for all three ledgers; returns silver payment legs.

    Writes one silver table per ledger, overwritten on rerun.
    """
    ws = Workspace.for_root(spark, root)
    out = None
    for spec in LEDGERS:
        stored = ws.save(ws.silver[spec.name], f"silver/{spec.name}")
        if spec.name == "payment_legs":
            out = stored
    return out


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of normalising the payment ledger (counts, dropped share, spellings)."""
    return cl.cleaning_audit(Workspace.for_root(spark, root).inputs.payment_legs)


def entity_flow_summary(spark: SparkSession, root: str) -> DataFrame:
    """Full-history transactional flow per client."""
    return flows.entity_flow_summary(Workspace.for_root(spark, root).inputs.payment_legs)


def transactional_aggregation(spark: SparkSession, root: str) -> DataFrame:
    """Clean the payment ledger, summarise flow per client and reconcile with statements.

    Writes the cleaning audit, the flow summary and the reconciliation.
    """
    ws = Workspace.for_root(spark, root)
    legs = ws.inputs.payment_legs
    ws.save(cl.cleaning_audit(legs), "transactional_cleaning_audit")
    summary = ws.save(flows.entity_flow_summary(legs), "transactional_flow_summary")
    return ws.save(flows.reconcile_external(summary, ws.snapshot), "transactional_reconciliation")


def pillar_spend_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Trailing-window flow per client and pillar; written as the long pillar table."""
    ws = Workspace.for_root(spark, root)
    return ws.save(ws.spend, "pillar_spend_long")


def pillar_mix_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Wide pillar mix per client; written as the wide pillar table."""
    ws = Workspace.for_root(spark, root)
    return ws.save(ws.mix, "pillar_spend_wide")


def fiscal_windows(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal-year windows per client from statements and the fallback calendar."""
    return Workspace.for_root(spark, root).windows


def gold_transactional(spark: SparkSession, root: str) -> DataFrame:
    """Collections and supplier payments per client and fiscal year; written as gold."""
    return Workspace.for_root(spark, root).rerun("gold_transactional")


def gold_cross_border(spark: SparkSession, root: str) -> DataFrame:
    """Cross-border inflows, outflows, inbound count and countries per client-year; written as gold."""
    return Workspace.for_root(spark, root).rerun("gold_cross_border")


def gold_trade(spark: SparkSession, root: str) -> DataFrame:
    """Trade payables and receivables per client-year; written as gold."""
    return Workspace.for_root(spark, root).rerun("gold_trade")


def pillar_spend_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Flow per client, clipped fiscal window and pillar; written as the long multi-year table."""
    ws = Workspace.for_root(spark, root)
    return ws.save(ws.spend_by_year, "pillar_spend_multiyear_long")


def pillar_panel(spark: SparkSession, root: str) -> DataFrame:
    """Yearly pillar spend pivoted per client and fiscal year; written as the wide multi-year table."""
    ws = Workspace.for_root(spark, root)
    return ws.save(ws.pillar_panel, "pillar_spend_multiyear_wide")
