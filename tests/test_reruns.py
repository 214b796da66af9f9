"""Ranking at size, reruns, rewritten tables and small hand-worked portfolio cases."""

import datetime as dt
import os

from pyspark.sql import functions as F

from walletscope.operators import anomalies as an
from walletscope.operators import questions as qs
from walletscope.operators import share_model as sm
from walletscope.operators import wallet as wal
from walletscope.operators.portfolio import client_profile
from walletscope.plans.workspace import Workspace
from walletscope.sources import expire_versions

TS = dt.datetime(2026, 1, 1)


def test_ranks_are_whole_for_many_clients(spark, tmp_path):
    rows = spark.range(20_000).select(F.pmod(F.hash("id"), F.lit(5000)).cast("double").alias("gap"), F.col("id"))
    ranked = wal.number_in_order(rows, [F.desc("gap"), F.col("id")], partitions=16)
    ranked.write.parquet(str(tmp_path / "ranked"))
    got = spark.read.parquet(str(tmp_path / "ranked")).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 20_001))
    assert [(-r.gap, r.id) for r in got] == sorted((-r.gap, r.id) for r in got)


def test_two_workspaces_write_and_read_one_root(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first, second = Workspace(spark, root), Workspace(spark, root)
    before = first.save(spark.range(5).toDF("x"), "shared")
    after = second.save(spark.range(7).toDF("x"), "shared")
    assert before.count() == 5 and after.count() == 7
    assert first.published("shared").count() == 7


def test_replaced_versions_go_once_their_readers_had_time(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ws = Workspace(spark, root)
    reader = ws.save(spark.range(3).toDF("x"), "rerun")  # planned before the reruns, read after them
    for n in range(10):
        last = ws.save(spark.range(n).toDF("x"), "rerun")
    assert reader.count() == 3 and len(os.listdir(ws.location("rerun"))) == 11
    spark.conf.set("spark.walletscope.retain.hours", "0")
    try:
        assert len(expire_versions(spark, f"{ws.tag}/rerun")) == 9
    finally:
        spark.conf.unset("spark.walletscope.retain.hours")
    assert len(os.listdir(ws.location("rerun"))) == 2 and last.count() == ws.published("rerun").count() == 9


MODEL = (
    "entity_name string, total_internal double, total_gap double, blended_share_pct double, tier string, "
    "currency string, fiscal_year int, " + ", ".join(f"internal_p{n} double, wallet_p{n} double, share_pct_p{n} double, flag_p{n} string" for n in (1, 2, 3))
)


def model_row(name, internal, gap):
    return (name, internal, gap, 50.0, "insufficient", "ZAR", 2025, *(internal, None, None, "unavailable") * 3)


def test_client_with_two_model_rows_fires_once_and_has_one_profile(spark):
    model = spark.createDataFrame([model_row("Acme", 10.0, 5.0), model_row("Acme", 20.0, 3.0)], MODEL)
    found = an.detect_anomalies(model)
    assert found.count() == found.select("entity_name", "pillar", "rule").distinct().count() == 4
    summary = {r.rule: (r.firings, r.affected_clients) for r in an.anomaly_summary(found).collect()}
    assert summary == {"wallet_unavailable": (3, 1), "reliability_insufficient": (1, 1)}
    rollup = spark.createDataFrame([("Acme", 1.0, 2.0)], "entity_name string, gap_zar_m double, blended_share_pct double")
    sections = spark.createDataFrame([], "client string, body string, written_at timestamp, doc_id long, doc_pos int")
    profile = client_profile(rollup, model, found, sections).collect()
    assert len(profile) == 1 and profile[0].topdown_gap == 3.0


def test_any_number_of_top_clients_can_be_asked_for(spark):
    asked = spark.createDataFrame([(1, TS, "x", "top 99999999999 opportunities"), (2, TS, "x", "Top gaps")], "question_id long, asked_at timestamp, asked_by string, text string")
    links = spark.createDataFrame([], "question_id long, entity_name string")
    tagged = {r.question_id: r.top_n for r in qs.tag_intents(asked, links).collect()}
    assert tagged == {1: 2**31 - 1, 2: 5}


def test_shared_name_words_link_to_one_client(spark):
    names = spark.createDataFrame([(f"Delta Mining {'x' * n}",) for n in range(1, 30)] + [("Ox",)], "entity_name string")
    asked = spark.createDataFrame([(1, TS, "x", "how is delta doing"), (2, TS, "x", "ox?")], "question_id long, asked_at timestamp, asked_by string, text string")
    assert {r.question_id: r.entity_name for r in qs.link_entities(asked, names).collect()} == {1: f"Delta Mining {'x' * 29}", 2: "Ox"}


def test_wallet_trend_by_hand(spark):
    rows = [("A", 2024, 1, False, 100.0, 10.0, 90.0), ("A", 2025, 1, True, 80.0, 15.0, 60.0), ("A", 2025, 1, False, 70.0, 1.0, 1.0), ("A", 2027, 1, False, 1.0, 1.0, 1.0)]
    panel = spark.createDataFrame(rows, "entity_name string, fiscal_year int, pillar int, partial_window boolean, wallet double, share_pct double, gap double")
    got = [tuple(r) for r in wal.wallet_trend(panel).collect()]
    assert got == [("A", 2025, 1, 15.0, 10.0, 5.0, 60.0, 90.0, -30.0, "gained", True)]


def test_validation_drift_by_hand(spark):
    metrics = spark.createDataFrame([("t", 0.1, 0.5, 0.4, True), ("t", 1.0, 0.5, 0.3, False), ("new", 0.1, 0.5, 0.2, True)], "target string, alpha double, l1_ratio double, r2 double, chosen boolean")
    later = dt.datetime(2026, 2, 1)
    runs = [(1, TS, "t", 0.1, 0.5, 0.3, 1.0, True), (2, later, "t", 1.0, 0.5, 0.25, 1.0, True), (3, later, "t", 0.1, 0.5, None, 1.0, True), (1, TS, "old", 0.1, 0.5, 0.9, 1.0, True)]
    stored = spark.createDataFrame(runs, "run_id long, run_at timestamp, target string, alpha double, l1_ratio double, r2 double, mse double, chosen boolean")
    got = {r.target: r for r in sm.validation_drift(metrics, stored).collect()}
    assert set(got) == {"t", "new", "old"}
    assert (got["t"].prev_run_id, round(got["t"].r2_change, 6), got["t"].setting_changed) == (2, 0.15, True)
    assert got["new"].r2_change is None and got["new"].setting_changed is None and got["old"].prev_r2 == 0.9
