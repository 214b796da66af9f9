"""Portfolio views over the learned-model predictions, for every client at once.

Inputs are prediction rows ``(entity_name, pillar, target, internal_zar,
predicted_share_pct, wallet_zar_m, gap_zar_m)``. A target is *valid* when
its wallet is positive and its gap known. All views group by client, so
they stay at client grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import PILLARS
from ..functions import format_rand, round_half_even, safe_div
from .wallet import number_in_order

MILLION = 1_000_000.0


def _valid():
    return F.col("wallet_zar_m").isNotNull() & (F.col("wallet_zar_m") > 0) & F.col("gap_zar_m").isNotNull()


def client_rollup(predictions: DataFrame, computable_only: bool = False) -> DataFrame:
    """Per client: summed flow, wallet and gap over valid targets, and the blended share.

    A client with no valid target keeps its row with NULL sums and ``n_valid`` 0.
    With ``computable_only``, every target with a wallet and a gap is valid, also a
    wallet of 0, and clients with no valid target are left out.
    """
    v = F.col("wallet_zar_m").isNotNull() & F.col("gap_zar_m").isNotNull() if computable_only else _valid()
    agg = predictions.filter(F.col("entity_name").isNotNull()).groupBy("entity_name").agg(
        F.count_if(v).cast("bigint").alias("n_valid"),
        F.sum(F.when(v, F.col("internal_zar") / MILLION)).alias("internal_zar_m"),
        F.sum(F.when(v, F.col("wallet_zar_m"))).alias("wallet_zar_m"),
        F.sum(F.when(v, F.col("gap_zar_m"))).alias("gap_zar_m"),
    )
    if computable_only:
        agg = agg.filter(F.col("n_valid") > 0)
    return agg.withColumn(
        "blended_share_pct", F.lit(100.0) * safe_div(F.col("internal_zar_m"), F.col("wallet_zar_m"))
    )


def pillar_rollup(predictions: DataFrame) -> DataFrame:
    """Per client: predicted share and gap of each pillar over its valid targets."""
    v = _valid()
    aggs = []
    for p in PILLARS:
        hit = v & (F.col("pillar") == p.number)
        aggs += [
            F.sum(F.when(hit, F.col("internal_zar") / MILLION)).alias(f"_i{p.number}"),
            F.sum(F.when(hit, F.col("wallet_zar_m"))).alias(f"_w{p.number}"),
            F.sum(F.when(hit, F.col("gap_zar_m"))).alias(f"gap_p{p.number}"),
        ]
    agg = predictions.filter(F.col("entity_name").isNotNull()).groupBy("entity_name").agg(*aggs)
    cols = ["entity_name"]
    for p in PILLARS:
        n = p.number
        cols += [
            (F.lit(100.0) * safe_div(F.col(f"_i{n}"), F.col(f"_w{n}"))).alias(f"share_p{n}"),
            F.col(f"gap_p{n}"),
        ]
    return agg.select(*cols)


def top_opportunities(rollup: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` clients with the largest known predicted gap, ranked 1..n (ties by name)."""
    top = rollup.filter(F.col("gap_zar_m").isNotNull()).orderBy(
        F.col("gap_zar_m").desc(), F.col("entity_name").asc()
    ).limit(n)
    w = Window.orderBy(F.col("gap_zar_m").desc(), F.col("entity_name").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "entity_name", "gap_zar_m", "blended_share_pct"
    )


def ranked_opportunities(rollup: DataFrame) -> DataFrame:
    """All clients with a known predicted gap, ranked like ``top_opportunities``."""
    known = rollup.filter(F.col("gap_zar_m").isNotNull()).select("entity_name", "gap_zar_m", "blended_share_pct")
    return number_in_order(known, [F.col("gap_zar_m").desc(), F.col("entity_name").asc()])


def lead_pillar(predictions: DataFrame) -> DataFrame:
    """Per client, the pillar with the largest summed gap (ties to the lower pillar), with its share."""
    ok = predictions.filter(F.col("gap_zar_m").isNotNull() & (F.col("wallet_zar_m") > 0))
    per = ok.groupBy("entity_name", "pillar").agg(
        F.sum("gap_zar_m").alias("gap_zar_m"),
        (F.lit(100.0) * safe_div(F.sum(F.col("internal_zar") / MILLION), F.sum("wallet_zar_m"))).alias("share_pct"),
    )
    best = per.groupBy("entity_name").agg(
        F.max(F.struct(F.col("gap_zar_m"), (-F.col("pillar")).alias("_neg"), "pillar", "share_pct")).alias("_b")
    )
    return best.select("entity_name", F.col("_b.pillar").cast("int").alias("pillar"),
                       F.col("_b.gap_zar_m").alias("gap_zar_m"), F.col("_b.share_pct").alias("share_pct"))


def gap_driver(predictions: DataFrame) -> DataFrame:
    """Per client: total known gap and the single target with the largest gap (ties alphabetical)."""
    ok = predictions.filter(F.col("gap_zar_m").isNotNull())
    agg = ok.groupBy("entity_name").agg(
        F.sum("gap_zar_m").alias("total_gap_zar_m"),
        F.min(F.struct((-F.col("gap_zar_m")).alias("_neg"), F.col("target"), F.col("gap_zar_m"))).alias("_t"),
        F.count(F.lit(1)).cast("bigint").alias("n_targets"),
    )
    return agg.select("entity_name", "total_gap_zar_m", F.col("_t.target").alias("top_target"),
                      F.col("_t.gap_zar_m").alias("top_gap_zar_m"), "n_targets")


def portfolio_kpis(rollup: DataFrame, model: DataFrame, predictions: DataFrame) -> DataFrame:
    """Headline numbers: clients, unweighted mean share, total gap, benchmarked and prediction counts."""
    bench_names = model.select("entity_name").distinct()
    flagged = rollup.join(bench_names.withColumn("_b", F.lit(True)), "entity_name", "left")
    has_share = F.col("blended_share_pct").isNotNull()
    k = flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.avg("blended_share_pct").alias("mean_share_pct"),
        F.coalesce(F.sum(F.when(has_share, F.col("gap_zar_m"))), F.lit(0.0)).alias("total_gap_zar_m"),
        F.count_if(F.col("_b").isNotNull()).cast("bigint").alias("benchmarked"),
    ).withColumn("_k", F.lit(1))
    p = predictions.agg(F.count(F.lit(1)).cast("bigint").alias("predictions")).withColumn("_k", F.lit(1))
    j = k.join(F.broadcast(p), "_k")
    return j.select("clients", "mean_share_pct", "total_gap_zar_m", "benchmarked",
                    (F.col("clients") - F.col("benchmarked")).alias("ml_only"), "predictions")


def whitespace_matrix(pillars: DataFrame, floor: float = 75.0) -> DataFrame:
    """Unclaimed share per client and pillar for the whitespace map.

    NULL share gives NULL cell; a share of 100% or more is ``full`` at the
    floor; otherwise the cell is ``max(floor, 100 - share)``.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(p.number).alias("pillar"), F.col(f"share_p{p.number}").alias("share_pct")) for p in PILLARS
    ])).alias("_c")
    long = pillars.select("entity_name", cells).select("entity_name", "_c.*")
    s = F.col("share_pct")
    fl = F.lit(float(floor))
    return long.select(
        "entity_name",
        F.col("pillar").cast("int").alias("pillar"),
        "share_pct",
        F.when(s.isNull(), F.lit(None).cast("double")).when(s >= 100, fl).otherwise(F.greatest(fl, 100.0 - s)).alias("cell"),
        F.when(s.isNull(), F.lit("")).when(s >= 100, F.lit("full"))
        .otherwise(F.format_string("%.1f%%", round_half_even(s, 1))).alias("label"),
        F.when(s.isNotNull(), F.greatest(F.lit(0.0), 100.0 - s)).alias("headroom"),
    )


def client_profile(rollup: DataFrame, model: DataFrame, anomalies: DataFrame, sections: DataFrame) -> DataFrame:
    """Learned and top-down estimates side by side per predicted client, with anomalies and note.

    ``sections`` are briefing sections ``(doc_id, client, body, written_at, doc_pos)``;
    the latest written one headed by the client is its note.
    """
    # The model row with the most flow counts; the other columns only settle ties.
    figures = ["total_internal", "total_gap", "blended_share_pct", "tier", "currency", "fiscal_year"]
    top_down = model.groupBy("entity_name").agg(F.max(F.struct(*figures)).alias("_m")).select(
        "entity_name", F.col("_m.total_gap").alias("topdown_gap"), F.col("_m.blended_share_pct").alias("topdown_share_pct"),
        "_m.tier", "_m.currency", "_m.fiscal_year",
    )
    rules = anomalies.groupBy("entity_name").agg(F.array_sort(F.collect_set("rule")).alias("_rules"))
    notes = sections.groupBy(F.col("client").alias("entity_name")).agg(
        F.max_by(F.col("body"), F.struct("written_at", "doc_id", "doc_pos")).alias("note")
    )
    j = rollup.join(top_down, "entity_name", "left").join(rules, "entity_name", "left").join(notes, "entity_name", "left")
    return j.select(
        "entity_name",
        F.col("gap_zar_m").alias("ml_gap_zar_m"),
        F.col("blended_share_pct").alias("ml_share_pct"),
        "topdown_gap", "topdown_share_pct", "tier", "currency",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        F.coalesce(F.col("_rules"), F.array().cast("array<string>")).alias("anomaly_rules"),
        "note",
    )


def format_amounts(predictions: DataFrame) -> DataFrame:
    """Each prediction's gap as short rand text (``R5.0m``, ``R3.5bn``, ``R1.25 trillion``)."""
    return predictions.select("entity_name", "target", format_rand(F.col("gap_zar_m")).alias("gap_text"))


TARGET_ORDER = ("revenue", "cost_of_sales", "trade_receivables", "trade_payables", "foreign_revenue")
TARGET_LABEL = {
    "revenue": "revenue",
    "cost_of_sales": "cost of sales",
    "trade_receivables": "trade receivables",
    "trade_payables": "trade payables",
    "foreign_revenue": "foreign revenue",
}


def _label(c):
    expr = None
    for k, v in TARGET_LABEL.items():
        expr = (F.when if expr is None else expr.when)(c == k, F.lit(v))
    return expr.otherwise(c)


def _order(c):
    expr = None
    for i, k in enumerate(TARGET_ORDER):
        expr = (F.when if expr is None else expr.when)(c == k, F.lit(i))
    return expr.otherwise(F.lit(len(TARGET_ORDER)))


def client_narratives(predictions: DataFrame) -> DataFrame:
    """A short sentence per client leading with its largest predicted gap.

    Other computable targets follow in a fixed order; targets without a
    positive share are named as not computable. Each client's list has at
    most one entry per target.
    """
    p = predictions.select(
        "entity_name",
        F.struct(
            _order(F.col("target")).alias("o"),
            _label(F.col("target")).alias("label"),
            F.col("gap_zar_m").alias("gap"),
            format_rand(F.col("gap_zar_m")).alias("gap_text"),
            round_half_even(F.col("predicted_share_pct"), 1).alias("share"),
        ).alias("t"),
    )
    g = p.groupBy("entity_name").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    ok = F.filter("ts", lambda t: t["gap"].isNotNull())
    bad = F.filter("ts", lambda t: t["gap"].isNull())
    lead = F.aggregate(
        ok, F.lit(None).cast(g.schema["ts"].dataType.elementType),
        lambda acc, t: F.when(acc.isNull() | (t["gap"] > acc["gap"]), t).otherwise(acc),
    )
    g = g.select("entity_name", ok.alias("ok"), bad.alias("bad"), lead.alias("lead"))
    others = F.filter("ok", lambda t: t["o"] != F.col("lead")["o"])
    lead_txt = F.concat(
        F.lit("Largest predicted gap is in "), F.col("lead")["label"], F.lit(" at "), F.col("lead")["gap_text"],
        F.lit(" (predicted share "), F.format_string("%.1f", F.col("lead")["share"]), F.lit("%)."),
    )
    other_txt = F.when(
        F.size(others) > 0,
        F.concat(F.lit(" Other gaps: "), F.array_join(F.transform(others, lambda t: F.concat(t["label"], F.lit(" "), t["gap_text"])), ", "), F.lit(".")),
    ).otherwise(F.lit(""))
    bad_txt = F.when(
        F.size("bad") > 0,
        F.concat(F.lit(" Not computable: "), F.array_join(F.transform("bad", lambda t: t["label"]), ", "), F.lit(".")),
    ).otherwise(F.lit(""))
    text = (
        F.when(F.size("ok") + F.size("bad") == 0, F.lit("No internal data to predict from."))
        .when(F.size("ok") == 0, F.concat(F.lit("No target could be computed."), bad_txt))
        .otherwise(F.concat(lead_txt, other_txt, bad_txt))
    )
    return g.select("entity_name", text.alias("narrative"))
