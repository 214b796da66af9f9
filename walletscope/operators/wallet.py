"""Top-down wallet model: statement proxies, share, gap, reliability and ranking.

The wallet of each pillar is sized from the client's statements:

* pillar 1 (transactional): revenue + cost of sales,
* pillar 2 (trade and working capital): inventory + receivables + payables,
* pillar 3 (cross-border): revenue x disclosed foreign-revenue %.

Share = internal flow / wallet and gap = wallet - internal flow, in rand
millions. Everything here is at client grain.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BASE_CURRENCY, FOREIGN_PCT_YEAR, PILLARS
from ..sources.sinks import save_and_reload
from ..functions import round_half_even, safe_div, sum_non_null

PILLAR_NUMBERS = [p.number for p in PILLARS]


def disclosed_foreign_pct(panel: DataFrame, year: int = FOREIGN_PCT_YEAR) -> DataFrame:
    """First non-NULL foreign-revenue % per client in ``year``, ordered by source file."""
    rows = panel.filter((F.col("fiscal_year") == year) & F.col("foreign_revenue_pct").isNotNull())
    first = rows.groupBy("entity_name").agg(
        F.min(F.struct(F.col("source_file"), F.col("foreign_revenue_pct"))).alias("_first")
    )
    return first.select("entity_name", F.col("_first.foreign_revenue_pct").alias("foreign_pct"))


def wallet_p1_expr(revenue, cost):
    return F.when(revenue.isNotNull(), revenue + F.coalesce(cost, F.lit(0.0)))


def wallet_p3_expr(revenue, foreign_pct):
    return revenue * foreign_pct / F.lit(100.0)


def wallet_proxies(snapshot: DataFrame, panel: DataFrame, year: int = FOREIGN_PCT_YEAR) -> DataFrame:
    """Top-down wallet per pillar per client, in rand millions."""
    fp = disclosed_foreign_pct(panel, year)
    j = snapshot.join(fp, "entity_name", "left")
    rev, cost = F.col("revenue_zar_m"), F.col("cost_of_sales_zar_m")
    return j.select(
        "entity_name",
        wallet_p1_expr(rev, cost).alias("wallet_p1"),
        cost.isNull().alias("cost_missing"),
        sum_non_null("inventory_zar_m", "trade_receivables_zar_m", "trade_payables_zar_m").alias("wallet_p2"),
        wallet_p3_expr(rev, F.col("foreign_pct")).alias("wallet_p3"),
        "foreign_pct",
        F.col("foreign_pct").isNotNull().alias("pillar3_estimated"),
    )


def reliability_tier(wallet_p1, currency, base_currency: str = BASE_CURRENCY):
    """``insufficient`` without a pillar-1 wallet, ``low`` for a non-base or unknown currency."""
    return (
        F.when(wallet_p1.isNull(), F.lit("insufficient"))
        .when(currency.isNull() | (currency != base_currency), F.lit("low"))
        .otherwise(F.lit("moderate"))
    )


MODEL_COLUMNS = (
    ["entity_id", "entity_name", "sector", "fiscal_year", "data_vintage_flag", "currency", "tier"]
    + [f"{m}_p{n}" for n in PILLAR_NUMBERS for m in ("internal", "wallet", "share_pct", "gap", "flag")]
    + ["pillar3_estimated", "total_internal", "total_wallet", "blended_share_pct", "total_gap"]
)


def wallet_model(mix: DataFrame, snapshot: DataFrame, proxies: DataFrame,
                 base_currency: str = BASE_CURRENCY) -> DataFrame:
    """Per client: internal flow, wallet, share, gap and flag per pillar, blended totals, tier.

    Every client in the pillar mix is kept; statements join by exact name.
    The blend counts the flow of all three pillars against the wallets that
    exist, which overstates share when a pillar lacks a wallet; the blend is
    withheld entirely when pillar 1 has no wallet.
    """
    snap = snapshot.select("entity_name", "fiscal_year", "data_vintage_flag", "currency")
    prox = proxies.select("entity_name", "wallet_p1", "wallet_p2", "wallet_p3", "pillar3_estimated")
    j = mix.join(snap, "entity_name", "left").join(prox, "entity_name", "left")
    for p in PILLARS:
        n = p.number
        internal = F.col(f"spend_{p.short}") / F.lit(1_000_000.0)
        wallet = F.col(f"wallet_p{n}")
        j = j.withColumn(f"internal_p{n}", internal)
        j = j.withColumn(f"share_pct_p{n}", round_half_even(safe_div(F.col(f"internal_p{n}"), wallet) * 100.0, 1))
        j = j.withColumn(f"gap_p{n}", round_half_even(wallet - F.col(f"internal_p{n}"), 1))
        j = j.withColumn(
            f"flag_p{n}",
            F.when(wallet.isNull(), F.lit("unavailable"))
            .when(F.col(f"gap_p{n}") < 0, F.lit("exceeds"))
            .otherwise(F.lit("")),
        )
    total_internal = F.col("internal_p1") + F.col("internal_p2") + F.col("internal_p3")
    j = j.withColumn("total_internal", total_internal)
    has_p1 = F.col("wallet_p1").isNotNull()
    j = j.withColumn("_tw", sum_non_null("wallet_p1", "wallet_p2", "wallet_p3"))
    j = j.withColumn("total_wallet", F.when(has_p1, F.col("_tw")))
    j = j.withColumn(
        "blended_share_pct",
        F.when(has_p1, round_half_even(safe_div(F.col("total_internal"), F.col("total_wallet")) * 100.0, 1)),
    )
    j = j.withColumn("total_gap", F.when(has_p1, round_half_even(F.col("total_wallet") - F.col("total_internal"), 1)))
    j = j.withColumn("tier", reliability_tier(F.col("wallet_p1"), F.col("currency"), base_currency))
    return j.select(*MODEL_COLUMNS)


def wallet_panel(pillar_panel: DataFrame, panel: DataFrame, base_currency: str = BASE_CURRENCY) -> DataFrame:
    """Top-down share and gap per client, fiscal year and pillar over the multi-year panel.

    Inner join on exact (name, year); each row uses its own figures and
    foreign %. Shares are rounded to 2 dp, gaps to 1 dp; no blend.
    """
    j = pillar_panel.join(panel, ["entity_name", "fiscal_year"], "inner")
    rev, cost = F.col("revenue_zar_m"), F.col("cost_of_sales_zar_m")
    wallets = {
        1: wallet_p1_expr(rev, cost),
        2: sum_non_null("inventory_zar_m", "trade_receivables_zar_m", "trade_payables_zar_m"),
        3: wallet_p3_expr(rev, F.col("foreign_revenue_pct")),
    }
    cells = []
    for p in PILLARS:
        internal = F.col(f"spend_{p.short}") / F.lit(1_000_000.0)
        cells.append(
            F.struct(
                F.lit(p.number).alias("pillar"),
                internal.alias("internal"),
                wallets[p.number].alias("wallet"),
            )
        )
    long = j.select(
        "entity_name", "fiscal_year", "partial_window", "currency", wallets[1].alias("_wallet_p1"),
        F.explode(F.array(*cells)).alias("c"),
    ).select("entity_name", "fiscal_year", "partial_window", "currency", "_wallet_p1", "c.*")
    wallet, internal = F.col("wallet"), F.col("internal")
    gap = round_half_even(wallet - internal, 1)
    return long.select(
        "entity_name",
        "fiscal_year",
        F.col("pillar").cast("int").alias("pillar"),
        "partial_window",
        "internal",
        "wallet",
        round_half_even(safe_div(internal, wallet) * 100.0, 2).alias("share_pct"),
        gap.alias("gap"),
        F.when(wallet.isNull(), F.lit("unavailable"))
        .when(wallet == 0, F.lit("zero wallet"))
        .when(gap < 0, F.lit("exceeds"))
        .otherwise(F.lit(""))
        .alias("flag"),
        reliability_tier(F.col("_wallet_p1"), F.col("currency"), base_currency).alias("tier"),
    )


def number_in_order(df: DataFrame, order, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in a total ``order`` without funnelling them through one task.

    Rows are range-partitioned on the order (partition ids follow the
    ranges), numbered within each partition, and shifted by the row counts of
    the partitions before them; only the per-partition counts, one row per
    partition, are gathered and broadcast. The numbered rows are stored first,
    since range bounds are sampled anew whenever a plan runs: counts and rows
    must come from the same partitions.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    numbered = save_and_reload(numbered, "numbered_rows")
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_rn")).cast("int")).drop("_pid", "_rn", "_off")


def opportunity_ranking(model: DataFrame) -> DataFrame:
    """Rank clients 1..n by total gap, largest first, unknown gaps last (ties by name, id, then sector)."""
    order = [F.col("total_gap").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ("entity_name", "entity_id", "sector")]]
    ranked = number_in_order(model, order)
    return ranked.select(
        "rank", "entity_id", "entity_name", "sector", "data_vintage_flag", "tier",
        "total_internal", "total_wallet", "blended_share_pct", "total_gap",
    )


def actionable_top(ranking: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` moderate-reliability clients, keeping their overall rank."""
    return (
        ranking.filter(F.col("tier") == "moderate")
        .orderBy("rank")
        .limit(k)
        .select("rank", "entity_name", "total_gap", "blended_share_pct")
    )


def model_coverage(model: DataFrame) -> DataFrame:
    """Clients with a wallet per pillar, and clients per reliability tier."""
    counts = model.agg(
        *[F.count(f"wallet_p{n}").alias(f"wallet_p{n}") for n in PILLAR_NUMBERS],
        F.count(F.lit(1)).alias("total"),
    )
    wallets = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(f"wallet_p{n}").alias("measure"), F.col(f"wallet_p{n}").alias("value"))
                      for n in PILLAR_NUMBERS])
        ).alias("m"),
        "total",
    ).select("m.measure", "m.value", "total")
    tiers = model.groupBy("tier").agg(F.count(F.lit(1)).alias("value")).select(
        F.concat(F.lit("tier_"), F.col("tier")).alias("measure"), "value", F.lit(1).alias("_k")
    )
    total = counts.select("total", F.lit(1).alias("_k"))
    tiers = tiers.join(F.broadcast(total), "_k").drop("_k")
    out = wallets.unionByName(tiers)
    return out.select("measure", F.col("value").cast("bigint"), F.col("total").cast("bigint"))


def load_impact(before: DataFrame, after: DataFrame, loaded: DataFrame) -> DataFrame:
    """Flow, gap and rank per client in two rankings; ``in_load`` marks the clients found in ``loaded``.

    Clients are matched by id, name and sector; a missing sector matches a missing one.
    """
    keys = ["entity_id", "entity_name", "sector"]

    def side(ranking, suffix):
        return ranking.select(
            F.struct(*keys).alias("client"), F.col("total_internal").alias(f"flow_{suffix}"),
            F.col("total_gap").alias(f"gap_{suffix}"), F.col("rank").alias(f"rank_{suffix}"),
        )

    sides = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    sides = sides.unionByName(loaded.select(F.struct(*keys).alias("client"), F.lit(True).alias("new")).distinct(), allowMissingColumns=True)
    values = [f"{m}_{s}" for m in ("flow", "gap", "rank") for s in ("before", "after")]
    merged = sides.groupBy("client").agg(*[F.max(v).alias(v) for v in values], F.coalesce(F.max("new"), F.lit(False)).alias("in_load"))
    ranked = merged.where("rank_before is not null or rank_after is not null")
    return ranked.select("client.*", "in_load", *values)


def missing_inputs(model: DataFrame, snapshot: DataFrame, proxies: DataFrame, rates: DataFrame) -> DataFrame:
    """Statement inputs each client lacks, the pillars each one alone blocks, and the flow at stake.

    Without a statement row only ``figures`` is listed. Without an exchange rate no
    money figure can be judged, so these are not listed. A figure of 0 is not missing.
    """
    flow = model.groupBy("entity_name").agg(F.sum("total_internal").alias("internal_zar_m"))
    known = rates.select(F.col("currency").alias("_rate_currency")).distinct()
    judged = snapshot.withColumn("_found", F.lit(True)).join(proxies.select("entity_name", "foreign_pct"), "entity_name", "left")
    judged = judged.join(known, F.upper(F.trim("currency")) == F.col("_rate_currency"), "left")
    found, rated = F.col("_found").isNotNull(), F.col("_rate_currency").isNotNull()
    stocks = F.coalesce("inventory_zar_m", "trade_receivables_zar_m", "trade_payables_zar_m")
    lacking = [
        ("figures", [1, 2, 3], ~found),
        ("exchange_rate", [1, 2, 3], found & ~rated),
        ("revenue", [1, 3], rated & F.col("revenue_zar_m").isNull()),
        ("cost_of_sales", [], rated & F.col("cost_of_sales_zar_m").isNull()),
        ("working_capital", [2], rated & stocks.isNull()),
        ("foreign_revenue_pct", [3], found & F.col("foreign_pct").isNull()),
    ]
    items = [
        F.when(is_missing, F.struct(F.lit(name).alias("missing"), F.array(*map(F.lit, pillars)).cast("array<int>").alias("pillars")))
        for name, pillars, is_missing in lacking
    ]
    rows = flow.join(judged, "entity_name", "left").select("entity_name", "internal_zar_m", F.explode(F.array_compact(F.array(*items))).alias("item"))
    return rows.select("entity_name", "item.missing", "item.pillars", "internal_zar_m")


def wallet_trend(panel: DataFrame) -> DataFrame:
    """Change of share and gap against the year before, per client and pillar.

    Years without a figure for the year before have no row. Of several rows for
    a client, year and pillar the one with the largest wallet counts.
    """
    keys = ["entity_name", "fiscal_year", "pillar"]
    best = panel.groupBy(*keys).agg(F.max(F.struct("wallet", "share_pct", "gap", "partial_window")).alias("_b"))
    rows = best.select(*keys, F.col("_b.share_pct").alias("share_pct"), F.col("_b.gap").alias("gap"), F.col("_b.partial_window").alias("partial"))
    before = rows.select(
        "entity_name", (F.col("fiscal_year") + 1).alias("fiscal_year"), "pillar",
        F.col("share_pct").alias("prev_share_pct"), F.col("gap").alias("prev_gap"), F.col("partial").alias("_prev_partial"),
    )
    change = F.col("share_pct") - F.col("prev_share_pct")
    return rows.join(before, keys).select(
        *keys, "share_pct", "prev_share_pct", change.alias("share_change"), "gap", "prev_gap",
        (F.col("gap") - F.col("prev_gap")).alias("gap_change"),
        F.when(change > 0, "gained").when(change < 0, "lost").when(change == 0, "unchanged").alias("movement"),
        (F.coalesce("partial", F.lit(False)) | F.coalesce("_prev_partial", F.lit(False))).alias("partial"),
    )
