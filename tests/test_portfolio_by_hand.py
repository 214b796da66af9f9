"""Portfolio views, comparisons and answers worked out by hand. All clients and figures are made up for the tests."""

import pytest

from walletscope.operators import anomalies as an
from walletscope.operators import comparison as cmp
from walletscope.operators import portfolio as pf
from walletscope.operators import questions as qs
from walletscope.operators import share_model as sm

PREDICTIONS = [
    # client, pillar, target, flow in rand, share %, wallet, gap (millions)
    ("Acme", 1, "revenue", 20e6, 10.0, 200.0, 180.0),
    ("Acme", 1, "cost_of_sales", 30e6, 30.0, 100.0, 70.0),
    ("Acme", 2, "trade_payables", 5e6, -1.0, None, None),
    ("Acme", 3, "foreign_revenue", 1e6, 0.1, 1000.0, 999.0),
    ("Beta", 1, "revenue", 90e6, 120.0, 75.0, -15.0),
    ("Beta", 2, "trade_receivables", 0.0, 5.0, 0.0, 0.0),
    ("Gone", 2, "trade_payables", 5e6, -1.0, None, None),
]
MODEL = "entity_id string, entity_name string, sector string, tier string, currency string, fiscal_year int, total_internal double, total_wallet double, total_gap double, " + ", ".join(
    f"internal_p{n} double, wallet_p{n} double, share_pct_p{n} double, flag_p{n} string" for n in (1, 2, 3))


@pytest.fixture(scope="module")
def predictions(spark):
    return spark.createDataFrame(PREDICTIONS, "entity_name string, pillar int, target string, internal_zar double, predicted_share_pct double, wallet_zar_m double, gap_zar_m double")


@pytest.fixture(scope="module")
def model(spark):
    def row(i, name, sector, tier, *cells):
        internal, wallet = sum(c[0] for c in cells), sum(c[1] or 0 for c in cells)
        return (i, name, sector, tier, "ZAR", 2025, internal, wallet, wallet - internal, *[x for a, b in cells for x in (a, b, None, "exceeds" if b and a > b else "")])

    return spark.createDataFrame([
        row("1", "Acme", " Mining", "moderate", (40.0, 100.0), (8.0, 0.0), (6.0, None)),
        row("2", "Acme", "mining ", "moderate", (10.0, 100.0), (0.0, 0.0), (0.0, None)),
        row("3", "Zeta", "MINING", "moderate", (50.0, 100.0), (0.0, 0.0), (0.0, 0.0)),
        row("4", "Beta", None, "insufficient", (5.0, None), (2.0, 1.0), (0.0, None)),
    ], MODEL)


def by_key(df, n=1):
    out = {}
    for r in df.collect():
        row = tuple(round(x, 6) if isinstance(x, float) else x for x in r)
        out[row[0] if n == 1 else row[:n]] = row[n:]
    return out


def test_rollups(predictions):
    assert by_key(pf.pillar_rollup(predictions)) == {
        "Acme": (round(5000 / 300, 6), 250.0, None, None, 0.1, 999.0), "Beta": (120.0, -15.0, None, None, None, None), "Gone": (None,) * 6}
    rollup = pf.client_rollup(predictions)
    assert [tuple(r)[:3] for r in pf.top_opportunities(rollup, 5).collect()] == [(1, "Acme", 1249.0), (2, "Beta", -15.0)]
    assert [r.entity_name for r in pf.top_opportunities(rollup, 1).collect()] == ["Acme"]


def test_leads_and_drivers(predictions):
    assert by_key(pf.lead_pillar(predictions)) == {"Acme": (3, 999.0, 0.1), "Beta": (1, -15.0, 120.0)}
    assert by_key(pf.gap_driver(predictions)) == {"Acme": (1249.0, "foreign_revenue", 999.0, 3), "Beta": (-15.0, "trade_receivables", 0.0, 2)}


def test_headline_numbers_and_whitespace(predictions, model):
    rollup = pf.client_rollup(predictions)
    share = 100 * 51 / 1300
    assert [round(x, 6) for x in pf.portfolio_kpis(rollup, model, predictions).first()] == [3, round((share + 120) / 2, 6), 1234.0, 2, 1, 7]
    cells = by_key(pf.whitespace_matrix(pf.pillar_rollup(predictions), 90.0), 2)
    assert cells["Acme", 1] == (round(50 / 3, 6), 90.0, "16.7%", round(100 - 50 / 3, 6)) and cells["Acme", 3] == (0.1, 99.9, "0.1%", 99.9)
    assert cells["Beta", 1] == (120.0, 90.0, "full", 0.0) and cells["Beta", 2] == (None, None, "", None) and len(cells) == 9


def test_narratives_lead_with_the_largest_gap(predictions):
    told = {r.entity_name: r.narrative for r in pf.client_narratives(predictions).collect()}
    assert told["Acme"] == ("Largest predicted gap is in foreign revenue at R999.0m (predicted share 0.1%). "
                            "Other gaps: revenue R180.0m, cost of sales R70.0m. Not computable: trade payables.")
    assert told["Gone"] == "No target could be computed. Not computable: trade payables."


def test_broken_proxies(model):
    assert [(r.entity_name, r.pillar) for r in an.proxy_breakdown(model).collect()] == [("Beta", "2")]


def test_models_side_by_side(predictions, model):
    got = by_key(cmp.model_disagreement(pf.pillar_rollup(predictions), model), 2)
    assert got == {
        ("Acme", 1): (round(50 / 3, 6), 40.0, round(5 / 12, 6), 250.0, 60.0, "moderate"),
        ("Acme", 3): (0.1, None, None, 999.0, None, "moderate"), ("Beta", 1): (120.0, None, None, -15.0, None, "insufficient")}


def test_sectors(predictions, model):
    got = by_key(cmp.sector_summary(model, pf.client_rollup(predictions)), 2)
    assert got == {
        ("mining", "moderate"): (2, 114.0, 200.0, 86.0, 57.0, 50.0, 64.0, round(5100 / 1300, 6)),
        (None, "insufficient"): (1, 7.0, None, None, None, None, None, 120.0)}


def test_scenarios_in_words(spark, predictions):
    sheet = spark.createDataFrame([("Acme",), ("Gone",), ("New",)], "entity_name string")
    got = by_key(cmp.scenario_narratives(sheet, predictions.where("entity_name <> 'Beta'")))
    assert got["Acme"][:3] == ("foreign_revenue", ["revenue", "cost_of_sales"], ["trade_payables"])
    assert got["Acme"][3] == ("Acme: largest predicted gap in foreign revenue, R999.0m of a wallet of R1.0bn at a predicted share of 0.1%. "
                              "Other gaps: revenue R180.0m at 10.0%, cost of sales R70.0m at 30.0%. Not computable: trade payables.")
    assert got["Gone"][:3] == (None, [], ["trade_payables"]) and "no target has a computable gap" in got["Gone"][3]
    assert got["New"][:3] == (None, [], []) and "figures are missing" in got["New"][3]


def test_predictions_before_and_after_a_load(spark, predictions):
    loaded = spark.createDataFrame([("Acme", "revenue"), ("New", "revenue")], "entity_name string, target string")
    after = predictions.where("target = 'revenue' AND entity_name = 'Acme'").withColumn("gap_zar_m", predictions.gap_zar_m + 1)
    got = by_key(cmp.prediction_changes(predictions.where("entity_name <> 'Gone'"), after, loaded), 2)
    assert got["Acme", "revenue"] == (True, 20e6, 20e6, 10.0, 10.0, 180.0, 181.0)
    assert got["Beta", "revenue"] == (False, 90e6, None, 120.0, None, -15.0, None) and len(got) == 6


def test_scores_by_hand(spark):
    models = spark.createDataFrame([
        ("revenue", [2e6, 5.0], [1e6, 1.0], [0.02, 0.0], 0.05, False), ("cost_of_sales", [0.0, 0.0], [1.0, 1.0], [0.0, 0.0], -0.1, False),
        ("foreign_revenue", [0.0, 0.0, 0.0], [1.0, 1.0, 1.0], [0.0, 1.0, 0.0], -3.0, True)],
        "target string, means array<double>, scales array<double>, coefficients array<double>, intercept double, log_target boolean")
    features = spark.createDataFrame([("Acme", "transactional", 4e6, 7.0, None), ("Acme", "cross_border", 1e6, 1.0, 0.0)], "entity_name string, feature_group string, f1 double, f2 double, f3 double")
    got = {r.target: r for r in sm.score(features, models).collect()}
    assert got["revenue"].predicted_share_pct == pytest.approx(9.0) and got["revenue"].wallet_zar_m == pytest.approx(4 / 0.09) and got["revenue"].gap_zar_m == pytest.approx(4 / 0.09 - 4)
    assert got["cost_of_sales"].predicted_share_pct == pytest.approx(-10.0) and got["cost_of_sales"].wallet_zar_m is None
    assert got["foreign_revenue"].predicted_share_pct == pytest.approx(100 * 2.718281828459045 ** -3)


def test_answers(spark, predictions, model, monkeypatch):
    monkeypatch.setattr(qs, "MAX_LISTED", 1)
    tagged = spark.createDataFrame([(1, None, "top_opportunities", 9), (2, "Acme", "gap_explanation", None), (3, None, "unmatched", None), (4, "Acme", "lead_pillar", None)],
                                   "question_id long, entity_name string, intent string, top_n int")
    top = pf.ranked_opportunities(pf.client_rollup(predictions))
    profile = spark.createDataFrame([], "entity_name string, tier string, topdown_gap double, currency string, fiscal_year int, anomaly_rules array<string>")
    got = {r.question_id: (r.answer, r.escalate) for r in qs.answer_questions(tagged, top, pf.client_narratives(predictions), profile, pf.gap_driver(predictions), pf.lead_pillar(predictions)).collect()}
    assert got[1] == ("Top opportunities by predicted gap: 1. Acme (R1.2bn). These are the first 1 of 2.", False)
    assert got[2] == ("Total predicted gap R1.2bn, driven mostly by foreign_revenue (R999.0m).", False)
    assert got[3] == (None, True) and got[4] == ("Lead with pillar 3: predicted gap R999.0m at a 0.1% share.", False)
