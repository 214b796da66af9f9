"""Physical-plan checks: no cartesian or nested-loop joins, Python only where intended."""

import contextlib
import io

import pytest

from helpers import data_dir
from walletscope.operators import anomalies as an
from walletscope.operators import notes as nt
from walletscope.operators import portfolio as pf
from walletscope.operators import profiling as pr
from walletscope.operators import questions as qs
from walletscope.operators import reports as rp
from walletscope.operators import share_model as sm
from walletscope.operators import wallet as wal
from walletscope.operators import flows
from walletscope.plans.workspace import Workspace

FORBIDDEN = ("CartesianProduct",)
# Jobs that attach a one-row global statistic (a quantile threshold, medians,
# portfolio counts) to their rows: a nested-loop join against one broadcast row.
ONE_ROW_STATISTIC = {"anomalies", "kpis", "one_to_one", "profile", "scenarios"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def ws(spark):
    return Workspace(spark, data_dir("sf0.01"))


def frames(ws):
    i = ws.inputs
    model = wal.wallet_model(ws.mix, ws.snapshot, ws.proxies)
    preds = ws.predictions
    yield "pillar_spend", ws.spend
    yield "gold_transactional", flows.gold_transactional(ws.silver["payment_legs"], ws.windows)
    yield "gold_cross_border", flows.gold_cross_border(ws.silver["fx_payments"], ws.windows)
    yield "spend_by_year", ws.spend_by_year
    yield "wallet_model", model
    yield "anomalies", an.detect_anomalies(model)
    yield "key_reuse", pr.profile_key_reuse("payment_legs", i.payment_legs)
    yield "consistency", pr.cross_dataset_consistency(ws.ledgers)
    yield "near_match", pr.near_match_names(i.payment_legs.select("entity_name"), ws.snapshot)
    yield "one_to_one", pr.check_one_to_one("payment_legs", i.payment_legs)
    yield "kpis", pf.portfolio_kpis(pf.client_rollup(preds), model, preds)
    yield "profile", pf.client_profile(pf.client_rollup(preds), model, an.detect_anomalies(model), ws.sections)
    yield "entity_claims", nt.verify_entity_claims(nt.extract_claims(ws.sections), model, nt.fact_pool(model, ws.proxies))
    yield "pool_claims", nt.verify_pool_claims(nt.answer_sections(i.briefing_notes), nt.fact_pool(model, ws.proxies))
    yield "links", qs.link_entities(i.analyst_questions, preds.select("entity_name"))
    yield "excerpt_audit", rp.selection_audit(rp.select_report(rp.classify_filenames(i.report_files)),
                                              i.report_files.select("doc_id", i.report_files.folder.alias("canonical")),
                                              rp.narrow_reports(i.report_pages))
    yield "scenarios", sm.score(sm.scenario_features(ws.latest_features, ws.gold_cross_border), ws.models)


def test_no_cartesian_or_nested_loop_joins(ws):
    for name, df in frames(ws):
        text = plan_text(df)
        for node in FORBIDDEN:
            assert node not in text, f"{name} plans a {node}"
        if name not in ONE_ROW_STATISTIC:
            assert "BroadcastNestedLoopJoin" not in text, f"{name} plans a nested-loop join"


def test_python_only_in_fold_solves(ws):
    for name, df in frames(ws):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), name
    holdout = plan_text(sm.group_holdout_predictions(ws.training_rows))
    assert "MapInPandas" in holdout
    assert "BatchEvalPython" not in holdout and "ArrowEvalPython" not in holdout


def test_window_filter_reaches_scan(ws):
    text = plan_text(ws.spend)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-07-01), LessThanOrEqual(date,2026-06-30)]" in text


def test_model_table_reload_gives_identical_predictions(spark, ws, tmp_path):
    path = str(tmp_path / "models")
    ws.models.write.mode("overwrite").parquet(path)
    reloaded = spark.read.parquet(path)
    a = sorted(sm.score(ws.latest_features, ws.models).collect())
    b = sorted(sm.score(ws.latest_features, reloaded).collect())
    assert a == b
