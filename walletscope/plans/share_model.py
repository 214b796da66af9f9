"""Jobs of the learned share model: training sets, validation, fit, scoring, scenarios."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import comparison as cmp
from ..operators import flows
from ..operators import share_model as sm
from ..sources import Inputs
from .workspace import Workspace


def share_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows of the four linear share targets."""
    return Workspace.for_root(spark, root).share_rows


def fx_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows of the foreign-revenue target in log space."""
    return Workspace.for_root(spark, root).fx_rows


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-target feature means and population deviations over the training rows."""
    return sm.standardize_features(Workspace.for_root(spark, root).training_rows)


def group_holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions per target, setting and training row (leave one client out)."""
    return Workspace.for_root(spark, root).holdout_predictions


def share_model_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Pooled held-out R² and MSE per target and setting, with the chosen setting; written."""
    return Workspace.for_root(spark, root).holdout_metrics


def train_share_models(spark: SparkSession, root: str) -> DataFrame:
    """One fitted elastic-net share model per target, written as the model table."""
    return Workspace.for_root(spark, root).models


def latest_features(spark: SparkSession, root: str) -> DataFrame:
    """Latest fiscal-year internal features per client and feature group."""
    return Workspace.for_root(spark, root).latest_features


def predict_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Share, wallet and gap per client and target from the saved models; written."""
    return Workspace.for_root(spark, root).predictions


def wallet_from_share(spark: SparkSession, root: str) -> DataFrame:
    """Wallet and gap from each predicted share, defined for positive shares."""
    return sm.wallet_from_share(Workspace.for_root(spark, root).predictions)


def score_scenarios(spark: SparkSession, root: str, factor: float = 1.1) -> DataFrame:
    """What-if scoring of every client's latest features scaled by ``factor``."""
    ws = Workspace.for_root(spark, root)
    feats = sm.scenario_features(ws.latest_features, ws.gold_cross_border, factor)
    return sm.score(feats, ws.models).select("entity_name", "target", "predicted_share_pct", "wallet_zar_m", "gap_zar_m")


def _recent_activity(ws: Workspace) -> DataFrame:
    return flows.activity_sheet(ws.gold_inputs, ws.params.trailing_start, ws.params.trailing_end)


def score_client_inputs(spark: SparkSession, root: str, sheet: DataFrame | None = None) -> DataFrame:
    """What-if scoring of a sheet of activity figures, by default each client's trailing twelve months."""
    ws = Workspace.for_root(spark, root)
    feats = sm.sheet_features(sheet or _recent_activity(ws), ws.gold_cross_border)
    return sm.score(feats, ws.models).select("entity_name", "target", "internal_zar", "predicted_share_pct", "wallet_zar_m", "gap_zar_m")


def scenario_narratives(spark: SparkSession, root: str, sheet: DataFrame | None = None) -> DataFrame:
    """The what-if results of a sheet of activity figures in words, one text per client."""
    sheet = sheet or _recent_activity(Workspace.for_root(spark, root))
    return cmp.scenario_narratives(sheet, score_client_inputs(spark, root, sheet))


LEDGER_OF_GROUP = {"trade": "trade_instruments", "transactional": "payment_legs", "cross_border": "fx_payments"}


def refresh_predictions(spark: SparkSession, root: str, cutoff: str = "2026-06-01 00:00:00") -> DataFrame:
    """Rescore clients after the load of ``cutoff`` with the models stored before it, and show what moved.

    The refreshed predictions are written as a table of their own.
    """
    ws = Workspace.for_root(spark, root)
    is_new = F.col("loaded_at") >= F.lit(cutoff).cast("timestamp")
    earlier = {name: df.where(~is_new) for name, df in ws.ledgers.items()}
    before = Workspace(spark, root, ws.params, Inputs(spark, root, earlier))
    before.tag = f"{ws.tag}-before-load"  # its tables stay apart from those of the whole ledgers
    after = ws.save(sm.score(ws.latest_features, before.models), "refreshed_predictions")
    loaded = [
        ws.ledgers[LEDGER_OF_GROUP[t.group]].where(is_new).select("entity_name", F.lit(t.name).alias("target")).distinct() for t in sm.TARGETS
    ]
    return cmp.prediction_changes(before.predictions, after, reduce(DataFrame.unionByName, loaded))


def holdout_wallet_error(spark: SparkSession, root: str) -> DataFrame:
    """Error of predicted wallets against published balances, for clients the model has not seen."""
    ws = Workspace.for_root(spark, root)
    return sm.holdout_wallet_error(ws.holdout_predictions, ws.holdout_metrics)


def validation_drift(spark: SparkSession, root: str) -> DataFrame:
    """Chosen setting and held-out R² of each share model against its previous stored run."""
    ws = Workspace.for_root(spark, root)
    return sm.validation_drift(ws.holdout_metrics, ws.inputs.validation_runs)
