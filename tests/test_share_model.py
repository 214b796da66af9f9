"""The moment-based leave-one-client-out model against a brute-force refit per fold."""

import numpy as np
import pytest

from walletscope.config import ModelGrid
from walletscope.operators import elastic_net
from walletscope.operators import share_model as sm

GRID = ModelGrid(alphas=(1e-3, 0.1), l1_ratios=(0.1, 0.9))


def coordinate_descent(Z, y, l1, l2, iters=200000, tol=1e-15):
    """Plain coordinate descent on RSS/(2n) + l1|w|_1 + l2|w|^2/2 (y centred, Z standardised)."""
    n, p = Z.shape
    w = np.zeros(p)
    col_sq = (Z * Z).sum(axis=0) / n
    for _ in range(iters):
        delta = 0.0
        for j in range(p):
            if col_sq[j] == 0:
                continue
            r = y - Z @ w + Z[:, j] * w[j]
            rho = Z[:, j] @ r / n
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (col_sq[j] + l2)
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    return w


def standardise(X):
    mu = X.mean(axis=0)
    sd = X.std(axis=0)
    sd = np.where(np.ptp(X, axis=0) > 0, sd, 1.0)
    return mu, sd


def brute_force(rows, grid):
    """Held-out predictions by refitting every fold from its rows."""
    out = {}
    for target in sorted({r[0] for r in rows}):
        t_rows = [r for r in rows if r[0] == target]
        p = 3 if target == "foreign_revenue" else 2
        clients = sorted({r[1] for r in t_rows})
        if len(clients) < 2:
            continue
        for a in grid.alphas:
            for ratio in grid.l1_ratios:
                for c in clients:
                    train = [r for r in t_rows if r[1] != c]
                    test = [r for r in t_rows if r[1] == c]
                    X = np.array([r[3:3 + p] for r in train], float)
                    y = np.array([r[6] for r in train], float)
                    mu, sd = standardise(X)
                    Z = (X - mu) / sd
                    w = coordinate_descent(Z, y - y.mean(), a * ratio, a * (1 - ratio))
                    for r in test:
                        z = (np.array(r[3:3 + p], float) - mu) / sd
                        out[(target, a, ratio, r[1], r[2])] = y.mean() + z @ w
    return out


# Invented training rows for the test: one client with a constant feature,
# repeated years, a client alone in its target, and values of mixed scale.
ROWS = [
    ("revenue", "A", 2024, 1.0e6, 2.0e6, None, 0.010),
    ("revenue", "A", 2025, 1.5e6, 2.1e6, None, 0.012),
    ("revenue", "B", 2024, 3.0e6, 0.5e6, None, 0.020),
    ("revenue", "B", 2025, 3.2e6, 0.5e6, None, 0.018),
    ("revenue", "C", 2025, 0.2e6, 9.0e6, None, 0.002),
    ("revenue", "D", 2026, 5.0e6, 1.0e6, None, 0.030),
    ("revenue", "D", 2026, 5.0e6, 1.0e6, None, 0.030),
    ("trade_payables", "A", 2024, 10.0, 0.0, None, 0.0),
    ("trade_payables", "B", 2024, 20.0, 0.0, None, 0.5),
    ("trade_payables", "C", 2024, 30.0, 0.0, None, 0.25),
    ("cost_of_sales", "Z", 2025, 1.0, 1.0, None, 0.1),
    ("foreign_revenue", "A", 2025, 14.0, 2.0, 1.5, -5.0),
    ("foreign_revenue", "B", 2025, 15.5, 3.0, 2.0, -6.0),
    ("foreign_revenue", "C", 2025, 13.1, 1.0, 1.0, -7.5),
    ("foreign_revenue", "D", 2026, 16.2, 3.5, 2.5, -4.0),
    ("foreign_revenue", "E", 2024, 12.0, 2.5, 0.5, -6.5),
    ("foreign_revenue", "E", 2025, 12.4, 1.5, 1.5, -6.1),
]


@pytest.fixture(scope="module")
def rows_df(spark):
    return spark.createDataFrame(ROWS, "target string, entity_name string, year int, x1 double, x2 double, "
                                       "x3 double, label double")


def test_holdout_matches_refit_per_fold(spark, rows_df):
    got = {
        (r.target, r.alpha, r.l1_ratio, r.entity_name, r.year): r.prediction
        for r in sm.group_holdout_predictions(rows_df, GRID).collect()
    }
    want = brute_force(ROWS, GRID)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-9), k


def test_a_feature_that_hardly_varies_without_one_client_still_counts(spark):
    """Made up so that all clients but Z lie within a millionth of its distance from them."""
    rng = np.random.default_rng(2)
    rows = [("revenue", c, 2024 + k, 7.0e5 + rng.normal(), float(rng.integers(1, 9)), None, rng.normal() / 50) for c in "ABCDE" for k in range(3)]
    rows += [("revenue", "Z", 2024, 9.0e11, 4.0, None, 0.01), ("revenue", "Z", 2025, 8.0e11, 5.0, None, 0.03)]
    rows += [("trade_payables", c, 2024, 5.0 if c != "Q" else 6.0, x, None, y) for c, x, y in (("O", 1.0, 0.1), ("P", 2.0, 0.3), ("Q", 4.0, 0.2), ("R", 3.0, 0.4))]
    df = spark.createDataFrame(rows, "target string, entity_name string, year int, x1 double, x2 double, x3 double, label double")
    got = {(r.target, r.alpha, r.l1_ratio, r.entity_name, r.year): r.prediction for r in sm.group_holdout_predictions(df, GRID).collect()}
    want = brute_force(rows, GRID)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-4, abs=1e-6), k
    sse = {k[:3]: 0.0 for k in want}
    for r in rows:
        for k in sse:
            if k[0] == r[0]:
                sse[k] += (got[(*k, r[1], r[2])] - r[6]) ** 2
    for m in sm.holdout_metrics(df, GRID).collect():
        n = sum(r[0] == m.target for r in rows)
        assert m.mse == pytest.approx(sse[m.target, m.alpha, m.l1_ratio] / n, rel=1e-6)


def test_single_client_target_is_skipped(spark, rows_df):
    targets = {r.target for r in sm.group_holdout_predictions(rows_df, GRID).collect()}
    assert "cost_of_sales" not in targets


def test_own_labels_never_reach_own_prediction(spark, rows_df):
    from pyspark.sql import functions as F

    changed = rows_df.withColumn("label", F.when(F.col("entity_name") == "B", F.col("label") * 7 + 1).otherwise(F.col("label")))
    a = {(r.target, r.alpha, r.l1_ratio, r.entity_name, r.year): r.prediction
         for r in sm.group_holdout_predictions(rows_df, GRID).collect() if r.entity_name == "B"}
    b = {(r.target, r.alpha, r.l1_ratio, r.entity_name, r.year): r.prediction
         for r in sm.group_holdout_predictions(changed, GRID).collect() if r.entity_name == "B"}
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-12)


def test_fit_reaches_objective_minimum(spark, rows_df):
    metrics = sm.holdout_metrics(rows_df, GRID)
    chosen = {r.target: r for r in metrics.filter("chosen").collect()}
    models = {r.target: r for r in sm.fit_share_models(rows_df, metrics).collect()}
    for target, m in models.items():
        p = 3 if target == "foreign_revenue" else 2
        t_rows = [r for r in ROWS if r[0] == target]
        X = np.array([r[3:3 + p] for r in t_rows], float)
        y = np.array([r[6] for r in t_rows], float)
        mu, sd = standardise(X)
        assert m.means == pytest.approx(list(mu), rel=1e-9)
        assert m.scales == pytest.approx(list(sd), rel=1e-9)
        assert m.intercept == pytest.approx(y.mean(), rel=1e-9, abs=1e-12)
        assert (m.alpha, m.l1_ratio) == (chosen[target].alpha, chosen[target].l1_ratio)
        Z = (X - mu) / sd
        n = len(y)
        yc = y - y.mean()
        l1, l2 = m.alpha * m.l1_ratio, m.alpha * (1 - m.l1_ratio)

        def f(w):
            return ((yc - Z @ w) ** 2).sum() / (2 * n) + l1 * np.abs(w).sum() + 0.5 * l2 * (w * w).sum()

        best = coordinate_descent(Z, yc, l1, l2)
        assert f(np.array(m.coefficients)) <= f(best) * (1 + 1e-6) + 1e-15


def test_pooled_r2_and_choice(spark, rows_df):
    preds = sm.group_holdout_predictions(rows_df, GRID).collect()
    metrics = {(r.target, r.alpha, r.l1_ratio): r for r in sm.holdout_metrics(rows_df, GRID).collect()}
    for key, m in metrics.items():
        ps = [r for r in preds if (r.target, r.alpha, r.l1_ratio) == key]
        y = np.array([r.label for r in ps])
        yhat = np.array([r.prediction for r in ps])
        sse = ((y - yhat) ** 2).sum()
        assert m.mse == pytest.approx(sse / len(y), rel=1e-9, abs=1e-15)
        assert m.r2 == pytest.approx(1 - sse / ((y - y.mean()) ** 2).sum(), rel=1e-9)
    for target in {k[0] for k in metrics}:
        rows = sorted((m for k, m in metrics.items() if k[0] == target), key=lambda m: (-m.r2, m.alpha, m.l1_ratio))
        assert rows[0].chosen and not any(r.chosen for r in rows[1:])


def test_solver_matches_coordinate_descent():
    rng = np.random.default_rng(7)
    for _ in range(30):
        Z = rng.normal(size=(12, 3))
        Z[:, 2] = Z[:, 0] * 0.9 + rng.normal(scale=0.1, size=12)
        Z = (Z - Z.mean(0)) / Z.std(0)
        y = Z @ np.array([0.5, -0.2, 0.1]) + rng.normal(scale=0.3, size=12)
        y = y - y.mean()
        a, r = rng.choice([1e-3, 0.01, 0.1]), rng.choice([0.1, 0.5, 0.9])
        Q = (Z.T @ Z / 12)[None]
        q = (Z.T @ y / 12)[None]
        w = elastic_net.solve_batch(Q, q, np.array([a * r]), np.array([a * (1 - r)]), np.ones((1, 3), bool))[0]
        cd = coordinate_descent(Z, y, a * r, a * (1 - r))
        fw = elastic_net.objective(Q, q, w[None], [a * r], [a * (1 - r)])[0]
        fc = elastic_net.objective(Q, q, cd[None], [a * r], [a * (1 - r)])[0]
        assert fw <= fc + 1e-12
