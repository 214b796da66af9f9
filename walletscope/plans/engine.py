"""The whole engine in order: bronze, silver, gold, pillar spend, wallet model, ranking,
anomalies and predictions, restartable.

Each step writes its tables to the warehouse (under ``engine/`` in the
root's folder) and reads the tables earlier steps wrote. A run log records
finished steps per run; rerunning with the same run id skips steps already done, so a
failed run resumes at the step that failed.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LEDGERS
from ..operators import anomalies as an
from ..operators import ingest
from ..operators import share_model as sm
from ..operators import wallet as wal
from ..operators.cleaning import clean_silver
from ..operators import flows
from ..sources import REQUIRED_LEDGER_FIELDS, SCHEMAS, conform, table_location, table_path, write_table
from .workspace import Workspace, input_fingerprint

RUN_LOG = "engine_run_log"


def _done_steps(spark: SparkSession, run_id: str) -> set[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_location(spark, RUN_LOG))
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return set()
    log = spark.read.parquet(path.toString())
    return {r["step"] for r in log.filter(F.col("run_id") == run_id).select("step").distinct().collect()}


def _record(spark: SparkSession, run_id: str, step: str, tables: list[str]) -> None:
    row = [(run_id, step, ",".join(tables), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    df = spark.createDataFrame(row, "run_id string, step string, tables string, finished_at timestamp")
    write_table(df, table_location(spark, RUN_LOG), mode="append")


def wallet_engine_run(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Run every engine step over ``root`` in order and return the step log of this run.

    Each step reads the tables the previous steps wrote, so a resumed run
    continues from stored results. Unless given, the run id follows from the
    input files, so changed inputs run every step again.
    """
    ws = Workspace(spark, root)
    run_id = run_id or f"run-{ws.tag}-{hashlib.sha1(repr(input_fingerprint(spark, root)).encode()).hexdigest()[:12]}"
    done = _done_steps(spark, run_id)

    def save(df: DataFrame, name: str) -> DataFrame:
        return ws.save(df, f"engine/{name}")

    def stored(name: str) -> DataFrame:
        return ws.published(f"engine/{name}")

    def bronze():
        for spec in LEDGERS:
            raw = conform(spark.read.parquet(table_path(root, spec.name)), SCHEMAS[spec.name], spec.name)
            accepted, rejected = ingest.split_rejected(raw, REQUIRED_LEDGER_FIELDS[spec.name])
            save(accepted, f"bronze/{spec.name}")
            save(rejected.withColumn("ledger", F.lit(spec.name)), f"quarantine/{spec.name}")
        return [f"bronze/{s.name}" for s in LEDGERS]

    def silver():
        for spec in LEDGERS:
            save(clean_silver(stored(f"bronze/{spec.name}")), f"silver/{spec.name}")
        return [f"silver/{s.name}" for s in LEDGERS]

    def gold():
        windows = ws.windows
        save(flows.gold_transactional(stored("silver/payment_legs"), windows), "gold/transactional")
        save(flows.gold_cross_border(stored("silver/fx_payments"), windows), "gold/cross_border")
        save(flows.gold_trade(stored("silver/trade_instruments"), windows), "gold/trade")
        return ["gold/transactional", "gold/cross_border", "gold/trade"]

    def pillar_spend():
        bronze_tables = {s.name: stored(f"bronze/{s.name}") for s in LEDGERS}
        p = ws.params
        spend = save(flows.pillar_spend(bronze_tables, p.trailing_start, p.trailing_end), "pillar_spend_long")
        save(flows.pillar_mix(spend), "pillar_spend_wide")
        return ["pillar_spend_long", "pillar_spend_wide"]

    def wallet_model():
        save(ws.panel, "financial_panel")
        model = wal.wallet_model(stored("pillar_spend_wide"), ws.snapshot, ws.proxies, ws.params.base_currency)
        save(model, "wallet_model")
        return ["financial_panel", "wallet_model"]

    def ranking():
        save(wal.opportunity_ranking(stored("wallet_model")), "opportunity_ranking")
        return ["opportunity_ranking"]

    def anomalies():
        found = save(an.detect_anomalies(stored("wallet_model")), "anomalies")
        save(an.anomaly_summary(found), "anomaly_summary")
        return ["anomalies", "anomaly_summary"]

    def predictions():
        g = {n: stored(f"gold/{n}") for n in ("transactional", "cross_border", "trade")}
        rows = save(sm.training_rows(
            sm.share_training_set(g["trade"], g["transactional"], ws.panel),
            sm.fx_training_set(g["cross_border"], ws.panel),
        ), "share_training_rows")
        metrics = save(sm.holdout_metrics(rows, ws.params.grid, save(sm.client_sums(rows), "share_client_sums")), "share_model_validation")
        models = save(sm.fit_share_models(rows, metrics), "share_models")
        latest = sm.latest_features(g["trade"], g["transactional"], g["cross_border"])
        save(sm.score(latest, models), "predictions")
        return ["share_model_validation", "share_models", "predictions"]

    steps = [
        ("bronze", bronze), ("silver", silver), ("gold", gold), ("pillar_spend", pillar_spend),
        ("wallet_model", wallet_model), ("ranking", ranking), ("anomalies", anomalies), ("predictions", predictions),
    ]
    log = []
    for order, (name, fn) in enumerate(steps, start=1):
        if name in done:
            log.append((order, name, "skipped"))
            continue
        tables = fn()
        _record(spark, run_id, name, tables)
        log.append((order, name, "ran"))
    return spark.createDataFrame(log, "step_order int, step string, status string").withColumn("run_id", F.lit(run_id))
