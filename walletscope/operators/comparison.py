"""Views that set the learned and the top-down wallet estimates side by side, and what-if results in words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import PILLARS
from ..functions import format_rand, round_half_even, safe_div


def model_disagreement(pillars: DataFrame, model: DataFrame) -> DataFrame:
    """Share and gap of both models per client and pillar, and the factor between the shares.

    The learned model decides which clients appear. Of several top-down rows of a client the
    one with the largest flow counts. A factor above 1 means that the top-down model
    sees less of the wallet captured than the learned one.
    """
    cells = [F.struct(F.lit(p.number).alias("pillar"), F.col(f"share_p{p.number}").alias("ml_share_pct"), F.col(f"gap_p{p.number}").alias("ml_gap_zar_m")) for p in PILLARS]
    learned = pillars.select("entity_name", F.inline(F.array(*cells))).where("ml_share_pct IS NOT NULL")
    estimates = F.struct("tier", *[f"{c}_p{p.number}" for p in PILLARS for c in ("internal", "wallet")]).alias("row")
    order = F.struct(-F.coalesce("total_internal", F.lit(float("-inf"))), F.col("sector").isNull(), "sector", F.col("entity_id").isNull(), "entity_id", estimates)
    one = model.groupBy("entity_name").agg(F.min(order).alias("_m")).select("entity_name", "_m.row.*")

    def of_pillar(name: str):
        return F.coalesce(*[F.when(F.col("pillar") == p.number, F.col(f"{name}_p{p.number}")) for p in PILLARS])

    internal, wallet = of_pillar("internal"), of_pillar("wallet")
    share = 100.0 * safe_div(internal, wallet)
    return learned.join(one, "entity_name", "left").select(
        "entity_name", "pillar", "ml_share_pct", share.alias("topdown_share_pct"),
        F.when(share > 0, F.col("ml_share_pct") / share).alias("factor"),
        "ml_gap_zar_m", (wallet - internal).alias("topdown_gap_zar_m"), "tier",
    )


def sector_summary(model: DataFrame, rollup: DataFrame) -> DataFrame:
    """Captured share of the clients' wallets per sector and reliability tier, and its spread over clients.

    Sector spellings that differ in case or outer spaces are one sector; an unknown sector is one of its own.
    """
    wallet = F.when(F.col("tier") != "insufficient", F.col("total_wallet"))
    clients = model.groupBy(F.lower(F.trim("sector")).alias("sector"), "tier", "entity_name").agg(
        F.sum("total_internal").alias("internal"), F.max(wallet).alias("wallet"))
    learned = rollup.select("entity_name", F.col("internal_zar_m").alias("_ml_internal"), F.col("wallet_zar_m").alias("_ml_wallet"))
    share = 100.0 * safe_div("internal", "wallet")
    g = clients.join(learned, "entity_name", "left").groupBy("sector", "tier").agg(
        F.count(F.lit(1)).alias("clients"), F.sum("internal").alias("internal_zar_m"), F.sum("wallet").alias("wallet_zar_m"),
        F.min(share).alias("min_share_pct"), F.max(share).alias("max_share_pct"),
        (100.0 * safe_div(F.sum("_ml_internal"), F.sum("_ml_wallet"))).alias("ml_share_pct"),
    )
    return g.select(
        "sector", "tier", "clients", "internal_zar_m", "wallet_zar_m", (F.col("wallet_zar_m") - F.col("internal_zar_m")).alias("gap_zar_m"),
        (100.0 * safe_div("internal_zar_m", "wallet_zar_m")).alias("share_pct"), "min_share_pct", "max_share_pct", "ml_share_pct",
    )


SCENARIO_TARGETS = ("trade_receivables", "trade_payables", "revenue", "cost_of_sales", "foreign_revenue")


def scenario_narratives(sheet: DataFrame, results: DataFrame) -> DataFrame:
    """What-if results of each client on ``sheet`` in words: the largest gap first, then the other targets."""
    place = F.array_position(F.array(*map(F.lit, SCENARIO_TARGETS)), F.col("target"))
    scored = results.groupBy("entity_name").agg(F.array_sort(F.collect_list(F.struct(
        place.alias("place"), "target", F.replace(F.col("target"), F.lit("_"), F.lit(" ")).alias("label"), F.col("gap_zar_m").alias("gap"),
        F.format_string("%.1f%%", round_half_even("predicted_share_pct", 1)).alias("share"),
        format_rand("gap_zar_m").alias("gap_text"), format_rand("wallet_zar_m").alias("wallet_text"),
    ))).alias("all"))
    every = sheet.select("entity_name").distinct().join(scored, "entity_name", "left")
    split = every.select(
        "entity_name", "all", F.filter("all", lambda t: t["gap"].isNotNull()).alias("known"), F.filter("all", lambda t: t["gap"].isNull()).alias("unknown"))
    largest = F.array_max(F.transform("known", lambda t: t["gap"]))
    led = split.withColumn("lead", F.get(F.filter("known", lambda t: t["gap"] == largest), F.lit(0)))
    led = led.withColumn("others", F.filter("known", lambda t: t["target"] != F.col("lead.target")))

    def names(column: str, field: str = "target"):
        return F.coalesce(F.transform(column, lambda t: t[field]), F.array().cast("array<string>"))

    def listed(before: str, texts):
        return F.when(F.size(texts) > 0, F.concat(F.lit(before), F.array_join(texts, ", "), F.lit("."))).otherwise("")

    lead = F.concat(F.lit(": largest predicted gap in "), F.col("lead.label"), F.lit(", "), F.col("lead.gap_text"), F.lit(" of a wallet of "),
                    F.col("lead.wallet_text"), F.lit(" at a predicted share of "), F.col("lead.share"), F.lit("."))
    details = F.transform("others", lambda t: F.concat(t["label"], F.lit(" "), t["gap_text"], F.lit(" at "), t["share"]))
    story = (
        F.when(F.col("all").isNull(), F.lit(": figures are missing, so no target was scored."))
        .when(F.col("lead").isNull(), F.concat(F.lit(": no target has a computable gap."), listed(" Not computable: ", names("unknown", "label"))))
        .otherwise(F.concat(lead, listed(" Other gaps: ", details), listed(" Not computable: ", names("unknown", "label"))))
    )
    return led.select(
        "entity_name", F.col("lead.target").alias("lead_target"), names("others").alias("other_targets"), names("unknown").alias("not_computable"),
        F.concat(F.coalesce("entity_name", F.lit("Unnamed client")), story).alias("narrative"))


def prediction_changes(before: DataFrame, after: DataFrame, loaded: DataFrame) -> DataFrame:
    """Flow, share and gap per client and target before and after a load; ``loaded`` names the (client, target) pairs it touched."""
    figures = {"internal": "internal_zar", "share": "predicted_share_pct", "gap": "gap_zar_m"}
    key = ["entity_name", "target"]
    sides = [df.select(*key, *[F.col(c).alias(f"{name}_{side}") for name, c in figures.items()]) for df, side in ((before, "before"), (after, "after"))]
    touched = loaded.select(*key).distinct().withColumn("_in", F.lit(True))
    j = sides[0].join(sides[1], key, "full").join(touched, key, "left")
    return j.select(*key, F.coalesce("_in", F.lit(False)).alias("in_load"), *[f"{name}_{side}" for name in figures for side in ("before", "after")])
