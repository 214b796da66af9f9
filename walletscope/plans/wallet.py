"""Jobs of the top-down wallet model: proxies, model, ranking, coverage, anomalies.

Each job takes a Spark session and a table root and returns its result.
Jobs whose result is a published table write it to the warehouse first
and return the stored table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, LEDGERS, Params
from ..operators import anomalies as an
from ..operators import flows
from ..operators import wallet as wal
from ..operators.cleaning import trailing_window
from ..operators.ingest import split_rejected
from ..sources import REQUIRED_LEDGER_FIELDS, Inputs
from ..sources.files import read_figures_records, read_ledger_csv, read_rates
from .workspace import Workspace


def wallet_proxies(spark: SparkSession, root: str) -> DataFrame:
    """Top-down wallet per pillar per client from statement proxies."""
    return Workspace.for_root(spark, root).proxies


def wallet_model_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per-client top-down model: flow, wallet, share, gap and flag per pillar, blend, tier."""
    return Workspace.for_root(spark, root).model


def wallet_model_from_files(spark: SparkSession, folder: str, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The top-down model from files in ``folder``, with the remaining tables from ``root``.

    ``folder`` holds one folder per ledger with headered CSV files, and the folders
    ``statement_figures`` and ``fx_rates`` with JSON, one object per line. Ledger rows
    that lack a required field or hold an unreadable one are set aside in
    ``quarantine/<ledger>``.
    """
    tables = {
        "statement_figures": read_figures_records(spark, f"{folder}/statement_figures", lines=True),
        "fx_rates": read_rates(spark, f"{folder}/fx_rates", lines=True),
    }
    ws = Workspace(spark, root, params, Inputs(spark, root, tables))
    for ledger in LEDGERS:
        delivered = read_ledger_csv(spark, f"{folder}/{ledger.name}", ledger.name)
        accepted, rejected = split_rejected(delivered, REQUIRED_LEDGER_FIELDS[ledger.name])
        ws.save(rejected, f"quarantine/{ledger.name}")
        ws.ledgers[ledger.name] = accepted
    return wal.wallet_model(ws.mix, ws.snapshot, ws.proxies, params.base_currency)


def wallet_model_panel(spark: SparkSession, root: str) -> DataFrame:
    """Top-down share and gap per client, fiscal year and pillar; written as the multi-year wallet table."""
    ws = Workspace.for_root(spark, root)
    return ws.save(wal.wallet_panel(ws.pillar_panel, ws.panel, ws.params.base_currency), "wallet_model_multiyear")


def opportunity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Clients ranked by total top-down gap; written as the ranking table."""
    ws = Workspace.for_root(spark, root)
    return ws.save(ws.ranking, "opportunity_ranking")


def load_impact(spark: SparkSession, root: str, cutoff: str = "2026-06-01 00:00:00") -> DataFrame:
    """What the ledger rows loaded from ``cutoff`` on changed in the ranking: flow, gap and rank per client."""
    ws = Workspace.for_root(spark, root)
    p = ws.params
    is_new = F.col("loaded_at") >= F.lit(cutoff).cast("timestamp")
    earlier = {name: df.where(~is_new) for name, df in ws.ledgers.items()}
    mix = flows.pillar_mix(flows.pillar_spend(earlier, p.trailing_start, p.trailing_end))
    before = wal.opportunity_ranking(wal.wallet_model(mix, ws.snapshot, ws.proxies, p.base_currency))
    newest = [trailing_window(df.where(is_new), p.trailing_start, p.trailing_end).select(*flows.ENTITY_KEYS).distinct() for df in ws.ledgers.values()]
    return wal.load_impact(before, ws.ranking, reduce(DataFrame.unionByName, newest))


def missing_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Worklist of the statement inputs each client lacks for a top-down wallet."""
    ws = Workspace.for_root(spark, root)
    return wal.missing_inputs(ws.model, ws.snapshot, ws.proxies, ws.inputs.fx_rates)


def actionable_top(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The first ``k`` moderate-reliability clients of the ranking."""
    return wal.actionable_top(Workspace.for_root(spark, root).ranking, k)


def model_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Clients with a wallet per pillar and clients per tier."""
    return wal.model_coverage(Workspace.for_root(spark, root).model)


def detect_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly firings of the top-down model; writes the table and its per-rule summary."""
    ws = Workspace.for_root(spark, root)
    found = ws.save(ws.anomalies, "anomalies")
    ws.save(an.anomaly_summary(found), "anomaly_summary")
    return found


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Firings and affected clients per anomaly rule."""
    return an.anomaly_summary(Workspace.for_root(spark, root).anomalies)


def wallet_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in top-down share and gap per client and pillar."""
    return wal.wallet_trend(wallet_model_panel(spark, root))
