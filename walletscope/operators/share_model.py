"""Learned share model: labelled rows, leave-one-client-out validation, fit, scoring.

Five targets, each with its own features (``x1``..``x3``) and label:

* ``trade_receivables`` / ``trade_payables``: gold trade flow over the
  statement balance; features receivables and payables.
* ``revenue`` / ``cost_of_sales``: collections over revenue and supplier
  payments over cost of sales; features collections and supplier payments.
* ``foreign_revenue``: log of cross-border inflows over foreign revenue;
  features are floored logs of inflows, inbound count and countries.

Validation holds out one client at a time. Rather than refitting per fold,
each client's sufficient statistics (count, sums, cross-products of
globally standardised features and centred labels) are aggregated once;
a fold's training statistics are the totals minus the held-out client's.
Every (target, fold, setting) problem is then solved exactly on executors
(see ``elastic_net``). A client's squared error is a quadratic form of its own
sums, so choosing a setting needs no prediction of single rows.

Which features are constant in a fold follows from its smallest and largest
values. Where one client holds nearly all variation of a feature, subtracting its
sums would leave rounding errors; the sums of such folds are taken anew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ModelGrid
from ..functions import safe_div
from .elastic_net import solve_batch
from .selection import exact_quantiles

MAX_FEATURES = 3
FEATURES = ("x1", "x2", "x3")
PAIRS = [(i, j) for i in range(MAX_FEATURES) for j in range(i, MAX_FEATURES)]


@dataclass(frozen=True)
class Target:
    """A share target: its feature group, internal-flow feature and model shape."""

    name: str
    group: str
    pillar: int
    internal_feature: str
    n_features: int
    log_target: bool


TARGETS = (
    Target("trade_receivables", "trade", 2, "f1", 2, False),
    Target("trade_payables", "trade", 2, "f2", 2, False),
    Target("revenue", "transactional", 1, "f1", 2, False),
    Target("cost_of_sales", "transactional", 1, "f2", 2, False),
    Target("foreign_revenue", "cross_border", 3, "f1", 3, True),
)
TARGET_BY_NAME = {t.name: t for t in TARGETS}

TRAIN_COLUMNS = ("target", "entity_name", "year", "x1", "x2", "x3", "label")


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def share_training_set(gold_trade: DataFrame, gold_transactional: DataFrame, panel: DataFrame) -> DataFrame:
    """Labelled rows of the four linear targets (two targets per joined client-year)."""
    million = F.lit(1_000_000.0)
    p_trade = panel.filter(
        F.col("trade_receivables_zar_m").isNotNull() & F.col("trade_payables_zar_m").isNotNull()
    ).select(
        "entity_name", F.col("fiscal_year").alias("year"),
        (F.col("trade_receivables_zar_m") * million).alias("_rb"),
        (F.col("trade_payables_zar_m") * million).alias("_pb"),
    )
    trade = gold_trade.join(p_trade, ["entity_name", "year"], "inner").select(
        "entity_name", "year",
        F.col("receivables").alias("x1"), F.col("payables").alias("x2"),
        safe_div(F.col("receivables"), F.col("_rb")).alias("_l1"),
        safe_div(F.col("payables"), F.col("_pb")).alias("_l2"),
        F.lit("trade_receivables").alias("_t1"), F.lit("trade_payables").alias("_t2"),
    )
    p_tx = panel.filter(
        F.col("revenue_zar_m").isNotNull() & F.col("cost_of_sales_zar_m").isNotNull()
    ).select(
        "entity_name", F.col("fiscal_year").alias("year"),
        (F.col("revenue_zar_m") * million).alias("_rv"),
        (F.col("cost_of_sales_zar_m") * million).alias("_cs"),
    )
    tx = gold_transactional.join(p_tx, ["entity_name", "year"], "inner").select(
        "entity_name", "year",
        F.col("collections").alias("x1"), F.col("supplier_payments").alias("x2"),
        safe_div(F.col("collections"), F.col("_rv")).alias("_l1"),
        safe_div(F.col("supplier_payments"), F.col("_cs")).alias("_l2"),
        F.lit("revenue").alias("_t1"), F.lit("cost_of_sales").alias("_t2"),
    )
    both = trade.unionByName(tx).filter(_finite(F.col("_l1")) & _finite(F.col("_l2")))
    long = both.select(
        "entity_name", "year", "x1", "x2",
        F.explode(F.array(
            F.struct(F.col("_t1").alias("target"), F.col("_l1").alias("label")),
            F.struct(F.col("_t2").alias("target"), F.col("_l2").alias("label")),
        )).alias("_p"),
    )
    return long.select(
        F.col("_p.target").alias("target"), "entity_name", F.col("year").cast("int").alias("year"),
        F.col("x1").cast("double").alias("x1"), F.col("x2").cast("double").alias("x2"),
        F.col("_p.label").alias("label"),
    )


def fx_training_set(gold_cross_border: DataFrame, panel: DataFrame) -> DataFrame:
    """Labelled rows of the foreign-revenue target, in log space with floored log features."""
    j = gold_cross_border.join(
        panel.select("entity_name", F.col("fiscal_year").alias("year"), "revenue_zar_m", "foreign_revenue_pct"),
        ["entity_name", "year"], "inner",
    )
    foreign_revenue = F.col("revenue_zar_m") * F.lit(1_000_000.0) * F.col("foreign_revenue_pct") / F.lit(100.0)
    share = safe_div(F.col("cross_border_inflows"), foreign_revenue)
    kept = j.withColumn("_share", share).filter(_finite(F.col("_share")) & (F.col("_share") > 0))
    return kept.select(
        "entity_name", F.col("year").cast("int").alias("year"),
        F.log(F.greatest(F.col("cross_border_inflows").cast("double"), F.lit(1.0))).alias("x1"),
        F.log(F.greatest(F.col("txn_count").cast("double"), F.lit(1.0))).alias("x2"),
        F.log(F.greatest(F.col("n_countries").cast("double"), F.lit(1.0))).alias("x3"),
        F.log(F.col("_share")).alias("label"),
    )


def training_rows(share_rows: DataFrame, fx_rows: DataFrame) -> DataFrame:
    """All targets' rows in one frame, ``x3`` NULL for two-feature targets."""
    lin = share_rows.withColumn("x3", F.lit(None).cast("double"))
    fx = fx_rows.withColumn("target", F.lit("foreign_revenue"))
    return lin.select(*TRAIN_COLUMNS).unionByName(fx.select(*TRAIN_COLUMNS))


def _n_features():
    expr = None
    for t in TARGETS:
        expr = (F.when if expr is None else expr.when)(F.col("target") == t.name, F.lit(t.n_features))
    return expr.otherwise(F.lit(2))


def standardize_features(rows: DataFrame) -> DataFrame:
    """Per target and feature: rows, mean, population deviation and scale (1 when constant)."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in FEATURES
    ])).alias("_c")
    long = rows.select("target", _n_features().alias("_p"), cells).select("target", "_p", "_c.*")
    long = long.filter(F.substring("feature", 2, 1).cast("int") <= F.col("_p"))
    stats = long.groupBy("target", "feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_pop("v").alias("std_pop"),
    )
    return stats.withColumn("scale", F.when(F.col("std_pop") > 0, F.col("std_pop")).otherwise(F.lit(1.0)))


def _global_standardise(rows: DataFrame) -> DataFrame:
    """Standardise features per target over all its rows and centre the label.

    Fold statistics are computed on these standardised values: the fold's own
    standardisation is an affine change of them, so results are identical,
    while the sums of squares stay well conditioned.
    """
    stats = rows.groupBy("target").agg(
        *[F.avg(f).alias(f"_m{i}") for i, f in enumerate(FEATURES)],
        *[F.stddev_pop(f).alias(f"_s{i}") for i, f in enumerate(FEATURES)],
        F.avg("label").alias("_ybar"),
    )
    j = rows.join(F.broadcast(stats), "target")
    out = j
    for i, f in enumerate(FEATURES):
        scale = F.when(F.col(f"_s{i}") > 0, F.col(f"_s{i}")).otherwise(F.lit(1.0))
        out = out.withColumn(f"_g{i}", F.coalesce((F.col(f) - F.col(f"_m{i}")) / scale, F.lit(0.0)))
        out = out.withColumn(f"_sc{i}", scale)
    return out.withColumn("_yc", F.col("label") - F.col("_ybar"))


MOMENT_COLS = (
    ["n"] + [f"s{i}" for i in range(MAX_FEATURES)]
    + [f"s{i}{j}" for i, j in PAIRS] + [f"sy{i}" for i in range(MAX_FEATURES)] + ["sy", "syy"]
)


def _moment_aggs(feature=lambda i: F.col(f"_g{i}")):
    aggs = [F.count(F.lit(1)).cast("double").alias("n")]
    aggs += [F.sum(feature(i)).alias(f"s{i}") for i in range(MAX_FEATURES)]
    aggs += [F.sum(feature(i) * feature(j)).alias(f"s{i}{j}") for i, j in PAIRS]
    aggs += [F.sum(feature(i) * F.col("_yc")).alias(f"sy{i}") for i in range(MAX_FEATURES)]
    aggs += [F.sum("_yc").alias("sy"), F.sum(F.col("_yc") ** 2).alias("syy")]
    return aggs


def _range_aggs():
    return [f(f"_g{i}").alias(f"{name}{i}") for i in range(MAX_FEATURES) for name, f in (("lo", F.min), ("hi", F.max))]


SOLUTION_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("l1_ratio", T.DoubleType()),
    ]
    + [T.StructField(f"mu{i}", T.DoubleType()) for i in range(MAX_FEATURES)]
    + [T.StructField(f"sd{i}", T.DoubleType()) for i in range(MAX_FEATURES)]
    + [T.StructField(f"w{i}", T.DoubleType()) for i in range(MAX_FEATURES)]
    + [T.StructField("b", T.DoubleType()), T.StructField("usable_mask", T.IntegerType())]
    + [T.StructField("n_out", T.DoubleType()), T.StructField("sse", T.DoubleType())]
)

def _sums(pdf: pd.DataFrame, prefix: str = "") -> tuple[np.ndarray, ...]:
    """Count, feature sums, cross-products, products with the label, label sum and label squares."""
    S = np.zeros((len(pdf), MAX_FEATURES, MAX_FEATURES))
    for i, j in PAIRS:
        S[:, i, j] = S[:, j, i] = pdf[f"{prefix}s{i}{j}"].to_numpy(float)
    s, sy = (np.stack([pdf[f"{prefix}{c}{i}"].to_numpy(float) for i in range(MAX_FEATURES)], axis=1) for c in ("s", "sy"))
    return pdf[f"{prefix}n"].to_numpy(float), s, S, sy, pdf[f"{prefix}sy"].to_numpy(float), pdf[f"{prefix}syy"].to_numpy(float)


def solve_moment_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve a batch of elastic-net problems given their training-fold moments.

    Moments are of features less ``lo`` in units of ``unit``. Where the sums of a held-out
    client are given (``out_``), its squared error follows from them.
    """
    p = MAX_FEATURES
    n, s, S, sy_vec, sy, _ = _sums(pdf)
    lo, hi, shift, unit = (np.stack([pdf[f"{c}{i}"].to_numpy(float) for i in range(p)], axis=1) for c in ("lo", "hi", "shift", "unit"))
    mu = s / n[:, None]
    ybar = sy / n
    cov = S / n[:, None, None] - mu[:, :, None] * mu[:, None, :]
    var = np.diagonal(cov, axis1=1, axis2=2)
    usable = (hi > lo) & (var > 0) & (np.arange(p)[None, :] < pdf["n_features"].to_numpy(int)[:, None])
    sd = np.sqrt(np.where(usable, var, 1.0))
    Q = cov / (sd[:, :, None] * sd[:, None, :])
    q = (sy_vec / n[:, None] - mu * ybar[:, None]) / sd
    Q = np.where(usable[:, :, None] & usable[:, None, :], Q, 0.0)
    q = np.where(usable, q, 0.0)
    a = pdf["alpha"].to_numpy(float)
    r = pdf["l1_ratio"].to_numpy(float)
    w = solve_batch(Q, q, a * r, a * (1.0 - r), usable)
    mu, sd = shift + unit * mu, np.where(usable, unit * sd, 1.0)
    out = pd.DataFrame({
        "target": pdf["target"].to_numpy(), "entity_name": pdf["entity_name"].to_numpy(),
        "alpha": a, "l1_ratio": r,
    })
    for i in range(p):
        out[f"mu{i}"] = mu[:, i]
        out[f"sd{i}"] = sd[:, i]
        out[f"w{i}"] = w[:, i]
    out["b"] = ybar
    out["usable_mask"] = (usable * (1 << np.arange(p))[None, :]).sum(axis=1).astype("int32")
    out["n_out"], out["sse"] = np.nan, np.nan
    if "out_n" in pdf:
        m, t, T, ty, y, yy = _sums(pdf, "out_")
        v = w / sd
        c = ybar - (v * mu).sum(axis=1)  # a prediction is c + v . features
        out["n_out"] = m
        out["sse"] = np.maximum(
            yy + m * c * c + np.einsum("bi,bij,bj->b", v, T, v) + 2 * c * (v * t).sum(axis=1) - 2 * c * y - 2 * (v * ty).sum(axis=1), 0.0)
    return out


def _solve(problems: DataFrame) -> DataFrame:
    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield solve_moment_batch(pdf)

    return problems.mapInPandas(run, SOLUTION_SCHEMA)


def _grid(grid: ModelGrid):
    return F.array(*[
        F.struct(F.lit(float(a)).alias("alpha"), F.lit(float(r)).alias("l1_ratio"))
        for a in grid.alphas for r in grid.l1_ratios
    ])


def _eligible(rows: DataFrame) -> DataFrame:
    """Rows of targets with at least two clients (leave-one-client-out needs two)."""
    ok = rows.groupBy("target").agg(F.count_distinct("entity_name").alias("_k")).filter("_k >= 2").select("target")
    return rows.join(F.broadcast(ok), "target", "left_semi")


def _prediction():
    z = None
    for i in range(MAX_FEATURES):
        term = F.col(f"w{i}") * (F.col(f"_g{i}") - F.col(f"mu{i}")) / F.col(f"sd{i}")
        z = term if z is None else z + term
    return F.col("_ybar") + F.col("b") + z


# A fold's sums are taken anew if a feature varies so much less in it than over all rows.
# With three clients or more, that happens only without the one client that lies apart,
# so a target has at most one such fold per feature; with two clients it has two folds at all.
NARROW_RANGE = 1e-3


def _standardised(rows: DataFrame) -> DataFrame:
    return _global_standardise(_eligible(rows)).withColumn("n_features", _n_features())


def client_sums(rows: DataFrame) -> DataFrame:
    """What validation needs of each (target, client): sums and feature ranges.

    Many steps read it, so store it before passing it on.
    """
    std = _standardised(rows)
    return std.groupBy("target", "entity_name", "n_features").agg(*_moment_aggs(), *_range_aggs())


def _folds(rows: DataFrame, per_client: DataFrame) -> DataFrame:
    """Training sums and feature ranges of every (target, held-out client), beside that client's own sums."""
    features = range(MAX_FEATURES)

    def end(i, name, f, others=False):
        """The most extreme value of a feature and its client, or the most extreme one of the other clients."""
        if others:
            return f(F.when(F.col("entity_name") != F.col(f"_{name}{i}.c"), F.col(f"{name}{i}"))).alias(f"_next_{name}{i}")
        return f(F.struct(F.col(f"{name}{i}").alias("v"), F.col("entity_name").alias("c"))).alias(f"_{name}{i}")

    ends = [(i, name, f) for i in features for name, f in (("lo", F.min), ("hi", F.max))]
    totals = per_client.groupBy("target").agg(*[F.sum(c).alias(f"_t_{c}") for c in MOMENT_COLS], *[end(*e) for e in ends])
    with_totals = per_client.join(F.broadcast(totals), "target")  # a row per target
    runners_up = with_totals.groupBy("target").agg(*[end(*e, others=True) for e in ends])
    folds = with_totals.join(F.broadcast(runners_up), "target").select(
        "target", "entity_name", "n_features",
        *[(F.col(f"_t_{c}") - F.col(c)).alias(c) for c in MOMENT_COLS], *[F.col(c).alias(f"out_{c}") for c in MOMENT_COLS],
        *[F.when(F.col("entity_name") == F.col(f"_{name}{i}.c"), F.col(f"_next_{name}{i}")).otherwise(F.col(f"_{name}{i}.v")).alias(f"{name}{i}")
          for i, name, _ in ends],
    )
    width = [F.col(f"hi{i}") - F.col(f"lo{i}") for i in features]
    narrow = F.greatest(*[(w > 0) & (w < NARROW_RANGE) for w in width])
    units = [F.when(w > 0, w).otherwise(F.lit(1.0)).alias(f"unit{i}") for i, w in enumerate(width)]
    own = folds.where(narrow).select("target", F.col("entity_name").alias("_held_out"), *[F.col(f"lo{i}").alias(f"shift{i}") for i in features], *units)
    plain = {**{f"shift{i}": F.lit(0.0) for i in features}, **{f"unit{i}": F.lit(1.0) for i in features}, **{c: F.col(c) for c in MOMENT_COLS}}
    if not own.take(1):
        return folds.withColumns(plain)
    anew = _standardised(rows).join(F.broadcast(own), "target").where(F.col("entity_name") != F.col("_held_out")).groupBy(
        "target", F.col("_held_out").alias("entity_name"), *[f"{c}{i}" for c in ("shift", "unit") for i in features]
    ).agg(*_moment_aggs(lambda i: (F.col(f"_g{i}") - F.col(f"shift{i}")) / F.col(f"unit{i}")))
    anew = anew.select("target", "entity_name", F.struct(*[c for c in anew.columns if c not in ("target", "entity_name")]).alias("_anew"))
    kept = [c for c in folds.columns if c not in plain]
    return folds.join(F.broadcast(anew), ["target", "entity_name"], "left").select(
        *kept, *[F.coalesce(F.col(f"_anew.{c}"), value).alias(c) for c, value in plain.items()])


def _fold_solutions(rows: DataFrame, sums: DataFrame, grid: ModelGrid) -> DataFrame:
    settings = F.explode(_grid(grid)).alias("_hp")
    problems = _folds(rows, sums).select("*", settings).select("*", F.col("_hp.alpha").alias("alpha"), F.col("_hp.l1_ratio").alias("l1_ratio")).drop("_hp")
    return _solve(problems)


def group_holdout_predictions(rows: DataFrame, grid: ModelGrid = ModelGrid(), sums: DataFrame | None = None) -> DataFrame:
    """Held-out prediction of every training row, per target and grid setting; ``sums`` are its stored ``client_sums``.

    Each prediction comes from the model fitted without the row's client;
    a client's own labels never reach its prediction.
    """
    solutions = _fold_solutions(rows, sums or client_sums(rows), grid)
    j = _standardised(rows).join(solutions, ["target", "entity_name"], "inner")
    return j.select(
        "target", "alpha", "l1_ratio", "entity_name", "year", "label", _prediction().alias("prediction")
    )


def holdout_metrics(rows: DataFrame, grid: ModelGrid = ModelGrid(), sums: DataFrame | None = None) -> DataFrame:
    """Pooled held-out R² and MSE per target and setting; flags the chosen setting.

    R² = 1 - SSE / sum((y - ybar)^2), ybar the mean of all the target's
    labels; the best R² wins, ties to the smaller alpha, then l1 ratio.
    """
    sums = sums or client_sums(rows)
    errors = _fold_solutions(rows, sums, grid).groupBy("target", "alpha", "l1_ratio").agg(F.sum("sse").alias("_sse"), F.sum("n_out").alias("_n"))
    spread = sums.groupBy("target").agg((F.sum("syy") - F.sum("sy") ** 2 / F.sum("n")).alias("_sst"))
    m = errors.join(F.broadcast(spread), "target").select(
        "target", "alpha", "l1_ratio",
        (F.lit(1.0) - safe_div(F.col("_sse"), F.col("_sst"))).alias("r2"),
        (F.col("_sse") / F.col("_n")).alias("mse"),
    )
    w = Window.partitionBy("target").orderBy(F.col("r2").desc_nulls_last(), "alpha", "l1_ratio")
    return m.withColumn("chosen", F.row_number().over(w) == 1)


MODEL_SCHEMA_COLUMNS = (
    "target", "features", "means", "scales", "coefficients", "intercept", "log_target", "alpha", "l1_ratio", "n_rows",
)


def fit_share_models(rows: DataFrame, metrics: DataFrame) -> DataFrame:
    """Refit each target on all its rows with its chosen setting; one model row per target.

    Means and scales are the training rows' mean and population deviation
    (scale 1 for a constant feature); coefficients apply to standardised
    features and the intercept to the label (log space for foreign revenue).
    """
    std = _standardised(rows)
    totals = std.groupBy("target", "n_features").agg(*_moment_aggs(), *_range_aggs())
    totals = totals.select("*", *[F.lit(v).alias(f"{c}{i}") for c, v in (("shift", 0.0), ("unit", 1.0)) for i in range(MAX_FEATURES)])
    params = (
        metrics.filter("chosen").select("target", "alpha", "l1_ratio")
        .join(std.groupBy("target").agg(
            *[F.first(f"_m{i}").alias(f"_m{i}") for i in range(MAX_FEATURES)],
            *[F.first(f"_sc{i}").alias(f"_sc{i}") for i in range(MAX_FEATURES)],
            F.first("_ybar").alias("_ybar"),
        ), "target")
    )
    problems = totals.join(params.select("target", "alpha", "l1_ratio"), "target").withColumn(
        "entity_name", F.lit(None).cast("string")
    )
    sol = _solve(problems).drop("entity_name").join(params, ["target", "alpha", "l1_ratio"])
    sol = sol.join(totals.select("target", "n_features", "n"), "target")
    k = F.col("n_features")

    def arr(fn):
        return F.slice(F.array(*[fn(i) for i in range(MAX_FEATURES)]), 1, k)

    def used(i):
        return (F.col("usable_mask").bitwiseAND(F.lit(1 << i))) != 0

    return sol.select(
        "target",
        F.slice(F.array(*[F.lit(f) for f in FEATURES]), 1, k).alias("features"),
        arr(lambda i: F.when(used(i), F.col(f"_m{i}") + F.col(f"_sc{i}") * F.col(f"mu{i}")).otherwise(F.col(f"_m{i}"))).alias("means"),
        arr(lambda i: F.when(used(i), F.col(f"_sc{i}") * F.col(f"sd{i}")).otherwise(F.lit(1.0))).alias("scales"),
        arr(lambda i: F.col(f"w{i}")).alias("coefficients"),
        (F.col("_ybar") + F.col("b")).alias("intercept"),
        (F.col("target") == "foreign_revenue").alias("log_target"),
        "alpha", "l1_ratio",
        F.col("n").cast("bigint").alias("n_rows"),
    )


def latest_features(gold_trade: DataFrame, gold_transactional: DataFrame, gold_cross_border: DataFrame) -> DataFrame:
    """Latest fiscal year's internal features per client, chosen separately per gold table."""

    def latest(df, group, f1, f2, f3=None):
        picked = df.groupBy("entity_name").agg(
            F.max_by(F.struct(
                F.col("year"), F.col(f1).cast("double").alias("f1"), F.col(f2).cast("double").alias("f2"),
                (F.col(f3).cast("double") if f3 else F.lit(None).cast("double")).alias("f3"),
            ), F.col("year")).alias("_r")
        )
        return picked.select("entity_name", F.lit(group).alias("feature_group"), "_r.year", "_r.f1", "_r.f2", "_r.f3")

    return (
        latest(gold_trade, "trade", "receivables", "payables")
        .unionByName(latest(gold_transactional, "transactional", "collections", "supplier_payments"))
        .unionByName(latest(gold_cross_border, "cross_border", "cross_border_inflows", "txn_count", "n_countries"))
        .select("entity_name", "feature_group", F.col("year").cast("int").alias("year"), "f1", "f2", "f3")
    )


def _target_frame(spark) -> DataFrame:
    rows = [(t.name, t.group, t.pillar, t.internal_feature) for t in TARGETS]
    return spark.createDataFrame(rows, "target string, feature_group string, pillar int, internal_feature string")


def score(features: DataFrame, models: DataFrame) -> DataFrame:
    """Apply the share models to per-client features; wallet and gap follow from the share.

    ``features`` has ``entity_name, feature_group, f1, f2, f3``. The model
    table holds one row per target, so it is broadcast.
    """
    targets = _target_frame(features.sparkSession)
    j = features.join(F.broadcast(targets), "feature_group").join(F.broadcast(models), "target")
    log_in = F.col("feature_group") == "cross_border"
    xs = [
        F.when(log_in, F.log(F.greatest(F.col(f), F.lit(1.0)))).otherwise(F.col(f))
        for f in ("f1", "f2", "f3")
    ]
    lin = F.col("intercept")
    for i, x in enumerate(xs):
        coef = F.try_element_at(F.col("coefficients"), F.lit(i + 1))
        term = coef * (x - F.try_element_at(F.col("means"), F.lit(i + 1))) / F.try_element_at(F.col("scales"), F.lit(i + 1))
        lin = lin + F.when(coef.isNotNull(), term).otherwise(F.lit(0.0))
    share = F.when(F.col("log_target"), F.exp(lin)).otherwise(lin)
    internal = F.when(F.col("internal_feature") == "f1", F.col("f1")).otherwise(F.col("f2"))
    out = j.select("entity_name", "pillar", "target", internal.alias("internal_zar"), share.alias("_share"))
    return with_wallet(out)


def with_wallet(df: DataFrame) -> DataFrame:
    """Add predicted share %, wallet and gap (rand millions), defined only for positive shares."""
    share = F.col("_share")
    ok = share > 0
    wallet = F.when(ok, F.col("internal_zar") / share / F.lit(1_000_000.0))
    return df.select(
        "entity_name", F.col("pillar").cast("int").alias("pillar"), "target", "internal_zar",
        (share * 100.0).alias("predicted_share_pct"),
        wallet.alias("wallet_zar_m"),
        F.when(ok, wallet - F.col("internal_zar") / F.lit(1_000_000.0)).alias("gap_zar_m"),
    )


def wallet_from_share(predictions: DataFrame) -> DataFrame:
    """Wallet and gap from a predicted share and internal flow; computable only for shares > 0."""
    share = F.col("predicted_share_pct") / 100.0
    ok = F.coalesce(share > 0, F.lit(False))
    wallet = F.when(ok, F.col("internal_zar") / share / F.lit(1_000_000.0))
    return predictions.select(
        "entity_name", "target", ok.alias("computable"), wallet.alias("wallet_zar_m"),
        F.when(ok, wallet - F.col("internal_zar") / F.lit(1_000_000.0)).alias("gap_zar_m"),
    )


def scenario_features(latest: DataFrame, gold_cross_border: DataFrame, factor: float = 1.1) -> DataFrame:
    """What-if features: latest features times ``factor``, zero as missing, gaps filled.

    Trade and transactional groups need both features. Cross-border needs
    inflows; a missing count or country number takes the exact median of
    that column over all gold cross-border rows.
    """
    scaled = latest.select(
        "entity_name", "feature_group",
        *[F.nullif(F.col(f) * F.lit(factor), F.lit(0.0)).alias(f) for f in ("f1", "f2", "f3")],
    )
    return complete_features(scaled, gold_cross_border)


def sheet_features(sheet: DataFrame, gold_cross_border: DataFrame) -> DataFrame:
    """Features from a sheet of activity figures, one row per ``entity_name`` (see ``flows.activity_sheet``)."""
    groups = {
        "trade": ("receivables", "payables"),
        "transactional": ("collections", "supplier_payments"),
        "cross_border": ("inflows", "txn_count", "n_countries"),
    }
    cells = [
        F.struct(F.lit(group).alias("feature_group"), *[
            (F.col(names[i]) if i < len(names) else F.lit(None)).cast("double").alias(f"f{i + 1}") for i in range(MAX_FEATURES)
        ])
        for group, names in groups.items()
    ]
    long = sheet.select("entity_name", F.explode(F.array(*cells)).alias("_c")).select("entity_name", "_c.*")
    return complete_features(long, gold_cross_border)


def complete_features(features: DataFrame, gold_cross_border: DataFrame) -> DataFrame:
    """Feature rows that can be scored, with missing cross-border counts filled by their exact medians."""
    counts = {"f2": "txn_count", "f3": "n_countries"}
    cells = F.array(*[F.struct(F.lit(f).alias("key"), F.col(c).cast("double").alias("v")) for f, c in counts.items()])
    medians = exact_quantiles(gold_cross_border.select(F.inline(cells)), 0.5)
    cb = F.col("feature_group") == "cross_border"
    filled = features.select("entity_name", "feature_group", "f1", *[
        F.when(cb, F.coalesce(f, F.lit(medians.get(f)).cast("double"))).otherwise(F.col(f)).alias(f) for f in counts
    ])
    return filled.filter(F.col("f1").isNotNull() & (cb | F.col("f2").isNotNull()))


def holdout_wallet_error(predictions: DataFrame, metrics: DataFrame) -> DataFrame:
    """How far held-out wallets lie from published balances per target, in percent, at the chosen setting.

    A wallet is flow / predicted share and the balance flow / actual share, so the
    error is actual / predicted - 1. It needs a positive predicted share.
    """
    chosen = metrics.filter("chosen").select("target", "alpha", "l1_ratio")
    held_out = predictions.join(F.broadcast(chosen), ["target", "alpha", "l1_ratio"])
    log_space = F.col("target").isin([t.name for t in TARGETS if t.log_target])
    actual, predicted = (F.when(log_space, F.exp(c)).otherwise(F.col(c)) for c in ("label", "prediction"))
    errors = held_out.select("target", F.when(predicted > 0, F.lit(100.0) * (actual / predicted - 1)).alias("_e"))
    kinds = {"": F.col("_e"), "abs ": F.abs("_e")}
    cells = F.array(*[F.struct(F.concat(F.lit(kind), F.col("target")).alias("key"), e.alias("v")) for kind, e in kinds.items()])
    medians = exact_quantiles(errors.select(F.inline(cells)), 0.5)

    def median(kind: str):
        known = [F.when(F.col("target") == t.name, F.lit(medians.get(kind + t.name)).cast("double")) for t in TARGETS]
        return F.coalesce(*known)

    return errors.groupBy("target").agg(F.count(F.lit(1)).alias("n_rows"), F.count("_e").alias("n_computable")).select(
        "*", median("").alias("median_error_pct"), median("abs ").alias("median_abs_error_pct"))


def validation_drift(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Chosen setting and held-out R² per target against the latest stored run that has one."""
    now = metrics.filter("chosen").select("target", "alpha", "l1_ratio", "r2")
    usable = runs.filter(F.col("chosen") & F.col("r2").isNotNull() & ~F.isnan("r2") & F.col("target").isNotNull())
    latest = usable.groupBy("target").agg(
        F.max(F.struct("run_at", "run_id", "r2", (-F.col("alpha")).alias("a"), (-F.col("l1_ratio")).alias("l"))).alias("_p")
    ).select(
        "target", F.col("_p.run_id").alias("prev_run_id"), (-F.col("_p.a")).alias("prev_alpha"),
        (-F.col("_p.l")).alias("prev_l1_ratio"), F.col("_p.r2").alias("prev_r2"),
    )
    return now.join(latest, "target", "full").select(
        "target", "alpha", "l1_ratio", "r2", "prev_run_id", "prev_alpha", "prev_l1_ratio", "prev_r2",
        (F.col("r2") - F.col("prev_r2")).alias("r2_change"),
        ((F.col("alpha") != F.col("prev_alpha")) | (F.col("l1_ratio") != F.col("prev_l1_ratio"))).alias("setting_changed"),
    )
