"""Hand-made edge cases for the operators, built from small inline rows."""

import datetime as dt

import pytest

from walletscope.operators import anomalies as an
from walletscope.operators import calendar as cal
from walletscope.operators import cleaning as cl
from walletscope.operators import flows
from walletscope.operators import notes as nt
from walletscope.operators import questions as qs
from walletscope.operators import reports as rp
from walletscope.operators import share_model as sm
from walletscope.operators import wallet as wal
from walletscope.functions import close
from walletscope.sources.schemas import FX_PAYMENTS, PAYMENT_LEGS, TRADE_INSTRUMENTS

D = dt.date
TS = dt.datetime(2025, 1, 1, 12, 0)


def leg(tid="T1", name="Acme Holdings", date=D(2024, 6, 30), leg_type="collections", direction="inbound",
        amount=100.0, currency="ZAR", memo=None):
    return (tid, "E1", name, "retail", date, leg_type, direction, amount, currency, "EFT", "B", "R", memo, TS)


def legs_df(spark, rows):
    return spark.createDataFrame(rows, PAYMENT_LEGS)


def test_cleaning_orders_differ(spark):
    df = legs_df(spark, [leg(currency="ZAR"), leg(currency="zar"), leg(memo="a"), leg(memo="b")])
    assert cl.clean_silver(df).count() == 4
    assert cl.normalize_ledger(df).count() == 3
    silver = cl.clean_silver(legs_df(spark, [leg(currency="ZAR"), leg(currency="zar")]))
    assert sorted(r.currency for r in silver.collect()) == ["ZAR", "ZAR"]


def test_dedup_is_idempotent_and_keeps_null_rows(spark):
    df = legs_df(spark, [leg(currency=None), leg(currency=None), leg(tid="T2")])
    once = cl.dedup_exact(df)
    assert once.count() == 2
    assert cl.dedup_exact(once).count() == 2


def windows_df(spark, rows):
    return spark.createDataFrame(rows, "entity_name string, fiscal_year int, fiscal_year_end string")


def test_overlapping_windows_count_twice(spark):
    # Year ends 30 June 2024 and 29 June 2025: the 2025 window starts on 30 June 2024.
    cal_df = windows_df(spark, [("Acme Holdings", 2024, "30 June 2024"), ("Acme Holdings", 2025, "29 June 2025")])
    w = cal.windows_from_calendar(cal_df)
    assert {(r.fiscal_year, r.window_start, r.window_end) for r in w.collect()} == {
        (2024, D(2023, 7, 1), D(2024, 6, 30)), (2025, D(2024, 6, 30), D(2025, 6, 29))
    }
    gold = flows.gold_transactional(legs_df(spark, [leg(date=D(2024, 6, 30))]), w)
    assert {r.year: r.collections for r in gold.collect()} == {2024: 100.0, 2025: 100.0}
    gold = flows.gold_transactional(legs_df(spark, [leg(date=D(2025, 6, 30))]), w)
    assert gold.count() == 0


def test_leap_day_and_unparseable_year_ends(spark):
    w = cal.windows_from_calendar(windows_df(spark, [
        ("A", 2024, "29 February 2024"), ("A", 2025, "FY25"), ("A", 2026, None), ("A", 2023, "30/06/2023"),
    ])).collect()
    assert [(r.fiscal_year, r.window_start, r.window_end) for r in w] == [(2024, D(2023, 3, 1), D(2024, 2, 29))]


def test_clip_partial_window(spark):
    w = cal.windows_from_calendar(windows_df(spark, [("A", 2024, "31 March 2024")]))
    c = cal.clip_windows(w, D(2023, 7, 1), D(2026, 6, 30)).collect()[0]
    assert c.partial_window is True and c.window_days == 275 and c.window_start == D(2023, 7, 1)


def test_empty_window_and_payroll_only_year(spark):
    w = cal.windows_from_calendar(windows_df(spark, [("Acme Holdings", 2024, "30 June 2024"),
                                                      ("Acme Holdings", 2025, "30 June 2025")]))
    pl = legs_df(spark, [leg(date=D(2024, 1, 5), leg_type="payroll", direction="outbound")])
    gold = flows.gold_transactional(pl, w).collect()
    assert [(r.year, r.collections, r.supplier_payments) for r in gold] == [(2024, 0.0, 0.0)]
    ledgers = {
        "payment_legs": pl,
        "fx_payments": spark.createDataFrame([], FX_PAYMENTS),
        "trade_instruments": spark.createDataFrame([], TRADE_INSTRUMENTS),
    }
    by_year = flows.pillar_spend_by_year(ledgers, w).collect()
    assert len(by_year) == 6
    y2025 = [r for r in by_year if r.fiscal_year == 2025]
    assert all(r.internal_spend_zar == 0.0 and r.transaction_count == 0 for r in y2025)


def snapshot_df(spark, rows):
    return spark.createDataFrame(rows, "entity_name string, fiscal_year int, data_vintage_flag string, currency string, "
                                       "revenue_zar_m double, cost_of_sales_zar_m double, trade_receivables_zar_m double, "
                                       "trade_payables_zar_m double, inventory_zar_m double")


def panel_df(spark, rows):
    return spark.createDataFrame(rows, "entity_name string, fiscal_year int, foreign_revenue_pct double, source_file string")


def mix_df(spark, rows):
    return spark.createDataFrame(rows, "entity_id string, entity_name string, sector string, spend_tb double, "
                                       "spend_twc double, spend_fcb double")


def test_wallet_proxies_nulls(spark):
    snap = snapshot_df(spark, [("A", 2025, "current", "ZAR", 100.0, None, None, None, None)])
    panel = panel_df(spark, [("A", 2025, None, "a.pdf")])
    r = wal.wallet_proxies(snap, panel).collect()[0]
    assert r.wallet_p1 == 100.0 and r.cost_missing is True and r.wallet_p2 is None and r.pillar3_estimated is False


def test_foreign_pct_first_by_source_file(spark):
    snap = snapshot_df(spark, [("A", 2025, "current", "ZAR", 200.0, 0.0, 1.0, 1.0, 1.0)])
    panel = panel_df(spark, [("A", 2025, 30.0, "b.pdf"), ("A", 2025, 10.0, "a.pdf"), ("A", 2025, None, "0.pdf")])
    r = wal.wallet_proxies(snap, panel).collect()[0]
    assert r.foreign_pct == 10.0 and r.wallet_p3 == 20.0


def _model(spark, snap_rows, mix_rows):
    snap = snapshot_df(spark, snap_rows)
    panel = panel_df(spark, [(r[0], 2025, None, "a.pdf") for r in snap_rows])
    return wal.wallet_model(mix_df(spark, mix_rows), snap, wal.wallet_proxies(snap, panel))


def test_gap_rounding_flag_and_tiers(spark):
    m = _model(spark, [
        ("A", 2025, "current", "ZAR", 100.0, None, None, None, None),
        ("B", 2025, "current", None, 100.0, None, None, None, None),
        ("C", 2025, "current", "ZAR", None, None, 5.0, None, None),
    ], [
        ("1", "A", "s", 100.04e6, 0.0, 0.0),
        ("2", "B", "s", 1e6, 0.0, 0.0),
        ("3", "C", "s", 1e6, 1e6, 0.0),
    ]).collect()
    by = {r.entity_name: r for r in m}
    assert by["A"].gap_p1 == 0.0 and by["A"].flag_p1 == "" and by["A"].tier == "moderate"
    assert by["B"].tier == "low"
    assert by["C"].tier == "insufficient" and by["C"].blended_share_pct is None and by["C"].total_wallet is None
    assert by["C"].wallet_p2 == 5.0 and by["C"].share_pct_p2 == 20.0


def test_zero_wallet_in_panel(spark):
    pillar = spark.createDataFrame([("A", 2025, 0.0, 0.0, 5e6, 5e6, False)],
                                   "entity_name string, fiscal_year int, spend_tb double, spend_twc double, "
                                   "spend_fcb double, total_spend double, partial_window boolean")
    panel = spark.createDataFrame(
        [("A", 2025, "ZAR", 100.0, 50.0, None, None, None, 0.0)],
        "entity_name string, fiscal_year int, currency string, revenue_zar_m double, cost_of_sales_zar_m double, "
        "trade_receivables_zar_m double, trade_payables_zar_m double, inventory_zar_m double, foreign_revenue_pct double",
    )
    r = [x for x in wal.wallet_panel(pillar, panel).collect() if x.pillar == 3][0]
    assert r.share_pct is None and r.gap == -5.0 and r.flag == "zero wallet"


def _scored_model(spark, rows):
    return spark.createDataFrame(rows, "entity_name string, tier string, total_gap double, blended_share_pct double, "
                                       "currency string")


def test_scale_mismatch_threshold(spark):
    m = _scored_model(spark, [("a", "low", 1.0, 1.0, "USD"), ("b", "low", 2.0, 1.0, "USD"),
                              ("c", "moderate", 3.0, 1.0, "ZAR"), ("d", "low", 10.0, 1.0, "USD")])
    got = an.scale_mismatch(m).collect()
    assert [r.entity_name for r in got] == ["d"]
    assert "4.75" in got[0].detail


def test_low_outlier_and_degenerate_peers(spark):
    m = _scored_model(spark, [("a", "moderate", 1.0, 10.0, "ZAR"), ("b", "moderate", 1.0, 10.0, "ZAR"),
                              ("c", "moderate", 1.0, 10.0, "ZAR"), ("d", "moderate", 1.0, 10.0, "ZAR"),
                              ("e", "moderate", 1.0, 0.0, "ZAR"), ("f", "low", 1.0, 3.0, "USD"),
                              ("g", "insufficient", None, None, None)])
    got = an.peer_outliers(m).collect()
    assert [(r.entity_name, r.rule) for r in got] == [("e", "statistical_outlier_low")]
    assert "z=-1.79" in got[0].detail
    same = _scored_model(spark, [("a", "low", 1.0, 2.0, "USD"), ("b", "low", 1.0, 2.0, "USD")])
    assert an.peer_outliers(same).count() == 0


def test_wallet_from_share(spark):
    pred = spark.createDataFrame([("A", t, 10e6, s) for t, s in [("a", 25.0), ("b", 0.0), ("c", -10.0), ("d", 200.0)]],
                                 "entity_name string, target string, internal_zar double, predicted_share_pct double")
    got = {r.target: r.gap_zar_m for r in sm.wallet_from_share(pred).collect()}
    assert got["a"] == pytest.approx(30.0) and got["b"] is None and got["c"] is None and got["d"] == pytest.approx(-5.0)


def test_report_choice_prefers_statement_non_copy(spark):
    files = spark.createDataFrame(
        [(1, "acme", 2025, "AFR2025.pdf", 1), (2, "acme", 2025, "AFR2025 (1).pdf", 1),
         (3, "acme", 2025, "annual report 2026.pdf", 1),
         (4, "beta", 2025, "interim-results-2025.pdf", 1), (5, "beta", 2025, "1H25_results.pdf", 1)],
        "doc_id bigint, folder string, target_year int, file_name string, size_bytes bigint",
    )
    got = {r.folder: r for r in rp.select_report(rp.classify_filenames(files)).collect()}
    assert got["acme"].file_name == "AFR2025.pdf" and got["acme"].method == "afs_match"
    # Both files are excluded, so the rule is relaxed; the one with a detected year wins.
    assert got["beta"].exclusion_relaxed is True and got["beta"].file_name == "interim-results-2025.pdf"
    flags = {r.doc_id: r for r in rp.classify_filenames(files).collect()}
    assert flags[5].is_excluded and flags[2].is_copy and flags[1].is_statement and flags[3].is_report


def test_expand_context_keeps_neighbours(spark):
    pages = spark.createDataFrame(
        [(1, p, "note 3 trade receivables" if p in (1, 5) else "prose") for p in range(1, 6)],
        "doc_id bigint, page_no int, text string",
    )
    tagged = rp.tag_pages(pages)
    kept = rp.expand_context(pages, tagged).collect()
    assert sorted(r.page_no for r in kept) == [1, 2, 4, 5]
    assert {r.page_no: r.tags for r in kept}[2] == []
    fb = rp.full_document_fallback(pages, rp.expand_context(pages, tagged)).collect()
    assert sorted(r.page_no for r in fb) == [1, 2, 3, 4, 5] and all(r.full_dump for r in fb)


def test_close_tolerance(spark):
    df = spark.createDataFrame([(4.0, 3.9), (448000.0, 447941.0), (0.3, 0.0), (None, 1.0), (0.0, 0.0)], "a double, b double")
    got = [r[0] for r in df.select(close("a", "b")).collect()]
    assert got == [True, True, False, False, True]


def test_sections_and_claims(spark):
    # Invented note text for the test.
    text = ("# Notes\n\npreamble 9%\n\n## 1. Acme Holdings — priority\n\nShare 5.5% and under-3%; wallet R1,5bn, "
            "flow R381.8m, for 3 m of the year.\n\n## 2. Beta Ltd\n\nReliability: LOW\n\n## 3. Acme Holdings\n\nR2 trillion\n")
    notes = spark.createDataFrame([(1, TS, "briefing", text)], "doc_id bigint, written_at timestamp, kind string, text string")
    secs = nt.split_sections(notes)
    got = {r.client: r for r in secs.collect()}
    assert set(got) == {"Acme Holdings", "Beta Ltd"}
    assert got["Acme Holdings"].body.strip() == "R2 trillion"
    claims = nt.extract_claims(spark.createDataFrame(
        [(1, "Acme", "Share 5.5% and under-3%; wallet R1,5bn, flow R381.8m, for 3 m of the year.")],
        "doc_id bigint, client string, body string")).collect()
    assert [(c.pos, c.kind, c.value) for c in claims] == [
        (0, "percent", 5.5), (1, "percent", -3.0), (2, "money", 15000.0), (3, "money", 381.8), (4, "money", 3.0)
    ]


def test_top_down_question_is_ranking_question(spark):
    q = spark.createDataFrame([(1, TS, "x", "top-down gap for Acme Holdings"), (2, TS, "x", "help"),
                               (3, TS, "x", "why is the gap so large for acme"), (4, TS, "x", "top 7 gaps")],
                              "question_id bigint, asked_at timestamp, asked_by string, text string")
    names = spark.createDataFrame([("Acme Holdings",)], "entity_name string")
    tagged = {r.question_id: r for r in qs.tag_intents(q, qs.link_entities(q, names)).collect()}
    assert tagged[1].intent == "top_opportunities" and tagged[1].top_n == 5
    assert tagged[2].intent == "help"
    assert tagged[3].intent == "gap_explanation" and tagged[3].entity_name == "Acme Holdings"
    assert tagged[4].top_n == 7


def test_pillar_spend_uses_signed_sums_over_all_statuses(spark):
    pl = legs_df(spark, [leg(date=D(2025, 8, 1), amount=100.0), leg(tid="T2", date=D(2025, 8, 2), amount=-30.0,
                                                                    direction="outbound"),
                         leg(tid="T3", date=D(2024, 8, 2), amount=1000.0)])
    ledgers = {"payment_legs": pl, "fx_payments": spark.createDataFrame([], FX_PAYMENTS),
               "trade_instruments": spark.createDataFrame([], TRADE_INSTRUMENTS)}
    r = flows.pillar_spend(ledgers).collect()
    assert [(x.pillar_key, x.internal_spend_zar, x.transaction_count) for x in r] == [("transactional_banking", 70.0, 2)]
    mix = flows.pillar_mix(flows.pillar_spend(ledgers)).collect()[0]
    assert mix.frac_tb == 1.0 and mix.frac_twc == 0.0 and mix.count_fcb == 0


def test_rand_amount_formatting(spark):
    from walletscope.functions import format_rand

    values = [None, 0.0, -5.0, 381.84, 999.94, 1000.0, 3456.0, -2500.0, 999999.0, 1_000_000.0, 8_830_000.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(format_rand("v")).collect()]
    assert got == ["n/a", "R0.0m", "R-5.0m", "R381.8m", "R999.9m", "R1.0bn", "R3.5bn", "R-2.5bn", "R1000.0bn",
                   "R1.00 trillion", "R8.83 trillion"]


def test_columns_left_out_still_tell_rows_apart(spark):
    """Made-up rows: a text that moves to another column, or is NULL instead of empty, makes another row."""
    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (1, "", "a"), (1, "a", ""), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "n int, x string, memo string")
    kept = cl.clean_silver(df, ["n"])
    assert kept.columns == ["n"] and sorted(r.n or 0 for r in kept.collect()) == [0, 1, 1, 1, 1]
    assert cl.normalize_ledger(df, ["n"]).count() == cl.normalize_ledger(df).count()


def test_repeats_are_dealt_out_before_they_are_grouped(spark):
    """Grouping a whole file split first would hold all its rows in one task."""
    df = spark.range(10).selectExpr("id % 5 n", "'memo' memo")
    kept = cl.dedup_exact(df, ["n"])
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 5 and "Aggregate" not in plan.split("Exchange")[-1]
