"""Load impact, missing inputs, activity sheets, held-out errors, report lines and caveats on small hand-worked rows."""

import datetime as dt
import math

from walletscope.operators import financials, flows, portfolio, reports, share_model, wallet

DAY = dt.date(2026, 1, 5)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_load_impact_matches_clients_with_missing_sector(spark):
    columns = "entity_id string, entity_name string, sector string, total_internal double, total_gap double, rank int"
    before = spark.createDataFrame([("1", "Acme", None, 5.0, 10.0, 1), ("2", "Gone", "x", 1.0, None, 2)], columns)
    after = spark.createDataFrame([("1", "Acme", None, 7.0, 8.0, 2), ("3", "New", "x", 1.0, 9.0, 1)], columns)
    loaded = spark.createDataFrame([("1", "Acme", None), ("3", "New", "x"), ("9", "Unranked", "x")], "entity_id string, entity_name string, sector string")
    assert rows(wallet.load_impact(before, after, loaded), "entity_id") == [
        ("1", "Acme", None, True, 5.0, 7.0, 10.0, 8.0, 1, 2),
        ("2", "Gone", "x", False, 1.0, None, None, None, 2, None),
        ("3", "New", "x", True, None, 1.0, None, 9.0, None, 1),
    ]


def test_missing_inputs(spark):
    names = ["Full", "No row", "No rate", "Bare", "Full"]
    model = spark.createDataFrame([(n, 2.0) for n in names], "entity_name string, total_internal double")
    snapshot = spark.createDataFrame(
        [("Full", " zar", 1.0, 0.0, None, None, 0.0), ("No rate", "XXX", None, None, None, None, None), ("Bare", "ZAR", None, None, None, None, None)],
        "entity_name string, currency string, revenue_zar_m double, cost_of_sales_zar_m double, inventory_zar_m double, trade_receivables_zar_m double, trade_payables_zar_m double",
    )
    proxies = spark.createDataFrame([("Full", 0.0), ("No rate", 5.0), ("Bare", None)], "entity_name string, foreign_pct double")
    rates = spark.createDataFrame([("ZAR", 1.0)], "currency string, rate_to_zar double")
    assert rows(wallet.missing_inputs(model, snapshot, proxies, rates), "entity_name", "missing") == [
        ("Bare", "cost_of_sales", [], 2.0), ("Bare", "foreign_revenue_pct", [3], 2.0), ("Bare", "revenue", [1, 3], 2.0),
        ("Bare", "working_capital", [2], 2.0), ("No rate", "exchange_rate", [1, 2, 3], 2.0), ("No row", "figures", [1, 2, 3], 2.0),
    ]


def test_activity_sheet_and_its_features(spark):
    silver = {
        "payment_legs": spark.createDataFrame(
            [("A", DAY, "collections", 5.0), ("A", DAY, "collections", 2.0), ("B", DAY, "tax", 1.0), ("C", dt.date(2020, 1, 1), "tax", 1.0)],
            "entity_name string, date date, leg_type string, amount_zar double"),
        "fx_payments": spark.createDataFrame(
            [("A", DAY, "inbound", 3.0, None), ("B", DAY, "outbound", 3.0, "DE")],
            "entity_name string, date date, direction string, value_zar double, counterparty_country string"),
        "trade_instruments": spark.createDataFrame(
            [("A", DAY, "letters_of_credit", "import", "issued", 4.0), ("A", DAY, "export_collections", "export", "active", 6.0), ("B", DAY, "letters_of_credit", "import", "expired", 4.0)],
            "entity_name string, date date, instrument_type string, direction string, status string, value_zar double"),
    }
    sheet = flows.activity_sheet(silver, dt.date(2026, 1, 1), dt.date(2026, 12, 31))
    columns = ("entity_name", "receivables", "payables", "collections", "supplier_payments", "inflows", "txn_count", "n_countries")
    assert rows(sheet.select(*columns), "entity_name") == [("A", 6.0, 4.0, 7.0, None, 3.0, 1, None), ("B", *[None] * 7)]
    gold = spark.createDataFrame([(1, 2), (3, 4)], "txn_count long, n_countries long")
    features = share_model.sheet_features(sheet, gold).select("entity_name", "feature_group", "f1", "f2", "f3")
    assert rows(features, "feature_group") == [("A", "cross_border", 3.0, 1.0, 3.0), ("A", "trade", 6.0, 4.0, None)]


def test_holdout_wallet_error(spark):
    predictions = spark.createDataFrame(
        [("revenue", 0.1, 0.5, 0.3, 0.2), ("revenue", 0.1, 0.5, 0.1, 0.2), ("revenue", 0.1, 0.5, 0.1, -1.0), ("revenue", 1.0, 0.5, 9.0, 1.0),
         ("foreign_revenue", 0.1, 0.5, math.log(0.4), math.log(0.2)), ("cost_of_sales", 0.1, 0.5, 0.4, 0.0)],
        "target string, alpha double, l1_ratio double, label double, prediction double")
    metrics = spark.createDataFrame(
        [(t, a, 0.5, a == 0.1) for t in ("revenue", "foreign_revenue", "cost_of_sales") for a in (0.1, 1.0)],
        "target string, alpha double, l1_ratio double, chosen boolean")
    got = {r[0]: [x if x is None else round(x, 6) for x in r[1:]] for r in share_model.holdout_wallet_error(predictions, metrics).collect()}
    assert got == {"revenue": [3, 2, 0.0, 50.0], "foreign_revenue": [1, 1, 100.0, 100.0], "cost_of_sales": [1, 0, None, None]}


def test_excerpt_lines(spark):
    narrowed = spark.createDataFrame(
        [(1, 1, [" \n a\n\nb \r\n"], ["p", "q"], False), (1, 2, [], [], False), (1, 3, [" x", "x\t", "y"], [], False), (2, 1, ["z"], ["p"], True)],
        "doc_id long, page_no int, texts array<string>, tags array<string>, full_dump boolean")
    assert rows(reports.excerpt_lines(narrowed), "doc_id", "line_no") == [
        (1, 1, 1, "--- PAGE 1 (matched: p, q) ---"), (1, 2, 1, "a"), (1, 3, 1, ""), (1, 4, 1, "b"),
        (1, 5, 2, "--- PAGE 2 (matched: context) ---"), (1, 6, 3, "--- PAGE 3 (matched: context) ---"), (1, 7, 3, "x"), (1, 8, 3, "y"),
        (2, 1, 1, "--- PAGE 1 (full dump) ---"), (2, 2, 1, "z"),
    ]


def test_report_caveats(spark):
    files = spark.createDataFrame(
        [(1, "ACME", 2025, "acme_2024.pdf"), (2, "Acme", 2024, "BETA-beta report.pdf"), (3, "unknown", 2024, "beta.pdf")],
        "doc_id long, folder string, target_year int, file_name string")
    selected = spark.createDataFrame(
        [("ACME", 2025, 1, "acme_2024.pdf", "fallback_no_afs_label", 2024, True), ("Acme", 2024, 2, "BETA-beta report.pdf", "afs_match", None, False)],
        "folder string, target_year int, doc_id long, file_name string, method string, year_detected int, exclusion_relaxed boolean")
    aliases = spark.createDataFrame([("acme", "acme"), ("beta", "beta")], "alias string, canonical string")
    got = rows(reports.report_caveats(files, selected, aliases).select("doc_id", "caveat"), "doc_id", "caveat")
    assert got == [(1, "exclusion_relaxed"), (1, "no_statements"), (1, "older_year"), (2, "other_client")]


def test_backfill_keeps_the_year_of_the_figures(spark):
    money = ("revenue_zar_m", "cost_of_sales_zar_m", "trade_receivables_zar_m", "trade_payables_zar_m", "inventory_zar_m")
    columns = "entity_name string, fiscal_year int, currency string, " + ", ".join(f"{m} double" for m in money)
    panel = spark.createDataFrame([(n, y, "ZAR", float(y), *[None] * 4) for n, y in (("A", 2024), ("B", 2025), ("C", 2024))], columns)
    snapshot = spark.createDataFrame([(n, 2024, "ZAR", 7.0, *[None] * 4) for n in "ABC"], columns)
    allowed = spark.createDataFrame([("A",), ("B",)], "entity_name string")
    got = financials.backfill_panel(panel, snapshot, allowed, 2025).select("entity_name", "fiscal_year", "revenue_zar_m", "backfilled", "figures_year")
    assert rows(got, "entity_name", "fiscal_year") == [
        ("A", 2024, 2024.0, False, 2024), ("A", 2025, 7.0, True, 2024), ("B", 2025, 2025.0, False, 2025), ("C", 2024, 2024.0, False, 2024),
    ]


def test_client_rollup_of_computable_targets(spark):
    predictions = spark.createDataFrame(
        [("A", 1e6, 4.0, 3.0), ("A", 1e6, 0.0, -1.0), ("B", 1e6, None, None)],
        "entity_name string, internal_zar double, wallet_zar_m double, gap_zar_m double",
    )
    assert rows(portfolio.client_rollup(predictions), "entity_name") == [("A", 1, 1.0, 4.0, 3.0, 25.0), ("B", 0, None, None, None, None)]
    assert rows(portfolio.client_rollup(predictions, computable_only=True), "entity_name") == [("A", 2, 2.0, 4.0, 2.0, 50.0)]
