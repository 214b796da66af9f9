"""Internal flow aggregates: pillar spend, gold tables and client flow summaries.

All aggregates group by client keys with Spark's partial (map-side)
aggregation, so a client with a third of the ledger sends only partial sums
through the shuffle. Fiscal-year aggregates first collapse the ledger to
client x date (x pillar or country) and only then join the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import PILLARS, TRAILING_END, TRAILING_START, DATA_END, DATA_START
from ..functions import round_half_even, safe_div
from .calendar import assign_fiscal_year, clip_windows
from .cleaning import normalize_ledger, trailing_window

ENTITY_KEYS = ("entity_id", "entity_name", "sector")
PILLAR_KEYS = [p.key for p in PILLARS]

#: The silver columns that the gold tables and the activity sheet are made from.
GOLD_INPUTS = {
    "payment_legs": ("entity_name", "date", "leg_type", "amount_zar"),
    "fx_payments": ("entity_name", "date", "direction", "counterparty_country", "value_zar"),
    "trade_instruments": ("entity_name", "date", "instrument_type", "direction", "status", "value_zar"),
}


def _ledger_amounts(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Union of the ledgers as ``(entity keys, date, pillar_key, amount)`` rows."""
    parts = []
    for p in PILLARS:
        df = ledgers[p.ledger]
        parts.append(
            df.select(
                *ENTITY_KEYS,
                "date",
                F.lit(p.key).alias("pillar_key"),
                F.col(p.amount_col).alias("amount"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _normalized_amounts(ledgers: dict[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """``_ledger_amounts`` of the normalised rows dated within ``[start, end]``."""
    used = {p.ledger: [*ENTITY_KEYS, "date", p.amount_col] for p in PILLARS}
    return _ledger_amounts({name: trailing_window(normalize_ledger(ledgers[name], columns), start, end) for name, columns in used.items()})


def _pillar_label():
    expr = None
    for p in PILLARS:
        expr = (F.when if expr is None else expr.when)(F.col("pillar_key") == p.key, F.lit(p.label))
    return expr


def pillar_spend(ledgers: dict[str, DataFrame], start: dt.date = TRAILING_START,
                 end: dt.date = TRAILING_END) -> DataFrame:
    """Trailing-window internal flow and row count per client variant and pillar.

    Each ledger is normalised (currency upper-cased, exact repeats dropped)
    before the window filter; the filter still reaches the Parquet scan
    because the date is part of the deduplication key. Sums are signed,
    over both directions and every trade status.
    """
    rows = _normalized_amounts(ledgers, start, end)
    agg = rows.groupBy(*ENTITY_KEYS, "pillar_key").agg(
        F.sum("amount").alias("internal_spend_zar"),
        F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
    )
    return agg.select(*ENTITY_KEYS, "pillar_key", _pillar_label().alias("pillar"),
                      "internal_spend_zar", "transaction_count")


def pillar_mix(spend: DataFrame) -> DataFrame:
    """Wide pillar mix per client: spends and counts per pillar, totals, fractions (4 dp)."""
    aggs = []
    for p in PILLARS:
        hit = F.col("pillar_key") == p.key
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("internal_spend_zar"))), F.lit(0.0)).alias(f"spend_{p.short}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("transaction_count"))), F.lit(0)).cast("bigint").alias(f"count_{p.short}"))
    wide = spend.groupBy(*ENTITY_KEYS).agg(*aggs)
    shorts = [p.short for p in PILLARS]
    total_spend = sum((F.col(f"spend_{s}") for s in shorts[1:]), F.col(f"spend_{shorts[0]}"))
    total_count = sum((F.col(f"count_{s}") for s in shorts[1:]), F.col(f"count_{shorts[0]}"))
    wide = wide.withColumn("total_spend", total_spend).withColumn("total_count", total_count.cast("bigint"))
    return wide.select(
        *ENTITY_KEYS,
        *[f"spend_{s}" for s in shorts],
        *[f"count_{s}" for s in shorts],
        "total_spend",
        "total_count",
        *[round_half_even(safe_div(F.col(f"spend_{s}"), F.col("total_spend")), 4).alias(f"frac_{s}") for s in shorts],
    )


def entity_flow_summary(payment_legs: DataFrame) -> DataFrame:
    """Full-history flow per client from the normalised payment ledger.

    Direction must match exactly; mis-cased directions count in gross only.
    """
    legs = normalize_ledger(payment_legs, [*ENTITY_KEYS, "date", "direction", "amount_zar"])
    inbound = F.col("direction") == "inbound"
    outbound = F.col("direction") == "outbound"
    agg = legs.groupBy(*ENTITY_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("txn_count"),
        F.sum("amount_zar").alias("gross"),
        F.coalesce(F.sum(F.when(inbound, F.col("amount_zar"))), F.lit(0.0)).alias("inbound"),
        F.coalesce(F.sum(F.when(outbound, F.col("amount_zar"))), F.lit(0.0)).alias("outbound"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return agg.select(*ENTITY_KEYS, "txn_count", "gross", "inbound", "outbound",
                      (F.col("inbound") - F.col("outbound")).alias("net"), "first_date", "last_date")


def reconcile_external(summary: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Full outer join of client flow with statement figures on the exact name."""
    s = summary.select(
        F.col("entity_name").alias("_s_name"), "entity_id", "txn_count", "gross", "net", F.lit(True).alias("_s")
    )
    f = snapshot.select(
        F.col("entity_name").alias("_f_name"), "fiscal_year", "currency", "revenue_zar_m", F.lit(True).alias("_f")
    )
    j = s.join(f, s["_s_name"] == f["_f_name"], "full_outer")
    status = (
        F.when(F.col("_s").isNotNull() & F.col("_f").isNotNull(), F.lit("matched"))
        .when(F.col("_s").isNotNull(), F.lit("internal_only"))
        .otherwise(F.lit("external_only"))
    )
    return j.select(
        F.coalesce("_s_name", "_f_name").alias("entity_name"),
        status.alias("status"),
        "entity_id", "txn_count", "gross", "net", "fiscal_year", "currency", "revenue_zar_m",
    )


def _zero(c):
    return F.coalesce(c, F.lit(0.0))


def gold_transactional(silver_legs: DataFrame, windows: DataFrame) -> DataFrame:
    """Collections and supplier payments per client and fiscal year.

    Any leg in a window creates the row; only the two leg types add to it.
    """
    daily = silver_legs.groupBy("entity_name", "date").agg(
        F.sum(F.when(F.col("leg_type") == "collections", F.col("amount_zar"))).alias("c"),
        F.sum(F.when(F.col("leg_type") == "supplier_payments", F.col("amount_zar"))).alias("s"),
    )
    assigned = assign_fiscal_year(daily, windows)
    return assigned.groupBy("entity_name", F.col("fiscal_year").alias("year")).agg(
        _zero(F.sum("c")).alias("collections"),
        _zero(F.sum("s")).alias("supplier_payments"),
    )


def gold_cross_border(silver_fx: DataFrame, windows: DataFrame) -> DataFrame:
    """Inflows, outflows, inbound count and distinct inbound countries per client and fiscal year.

    The daily pre-aggregate keeps each inbound country apart so the distinct
    count stays exact after the calendar join.
    """
    inbound = F.col("direction") == "inbound"
    daily = silver_fx.groupBy(
        "entity_name", "date", F.when(inbound, F.col("counterparty_country")).alias("country")
    ).agg(
        F.sum(F.when(inbound, F.col("value_zar"))).alias("i"),
        F.sum(F.when(F.col("direction") == "outbound", F.col("value_zar"))).alias("o"),
        F.count(F.when(inbound, F.col("value_zar"))).alias("n"),
    )
    assigned = assign_fiscal_year(daily, windows)
    return assigned.groupBy("entity_name", F.col("fiscal_year").alias("year")).agg(
        _zero(F.sum("i")).alias("cross_border_inflows"),
        _zero(F.sum("o")).alias("cross_border_outflows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("txn_count"),
        F.count_distinct("country").cast("bigint").alias("n_countries"),
    )


def _working_capital_sides():
    """Conditions for trade instruments that count as payables and as receivables."""
    live = F.col("status").isin("active", "issued")
    lc = F.col("instrument_type") == "letters_of_credit"
    export = F.col("direction") == "export"
    payable = live & lc & (F.col("direction") == "import")
    return payable, live & export & (lc | (F.col("instrument_type") == "export_collections"))


def gold_trade(silver_trade: DataFrame, windows: DataFrame) -> DataFrame:
    """Working-capital payables and receivables per client and fiscal year.

    Only active or issued instruments contribute; payables are import
    letters of credit, receivables export letters of credit and export
    collections. Any instrument in a window creates the row.
    """
    payable, receivable = _working_capital_sides()
    daily = silver_trade.groupBy("entity_name", "date").agg(
        F.sum(F.when(payable, F.col("value_zar"))).alias("p"),
        F.sum(F.when(receivable, F.col("value_zar"))).alias("r"),
    )
    assigned = assign_fiscal_year(daily, windows)
    return assigned.groupBy("entity_name", F.col("fiscal_year").alias("year")).agg(
        _zero(F.sum("p")).alias("payables"),
        _zero(F.sum("r")).alias("receivables"),
    )


def activity_sheet(silver: dict[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """Each client's own activity between two dates, defined as in the gold tables.

    One row per client with any ledger row in the period; a figure that no row
    contributes to is NULL rather than 0.
    """
    legs, fx, trade = (trailing_window(silver[name], start, end) for name in ("payment_legs", "fx_payments", "trade_instruments"))
    payable, receivable = _working_capital_sides()
    inbound = F.col("direction") == "inbound"
    parts = [
        trade.groupBy("entity_name").agg(
            F.sum(F.when(receivable, F.col("value_zar"))).alias("receivables"),
            F.sum(F.when(payable, F.col("value_zar"))).alias("payables"),
        ),
        legs.groupBy("entity_name").agg(
            F.sum(F.when(F.col("leg_type") == "collections", F.col("amount_zar"))).alias("collections"),
            F.sum(F.when(F.col("leg_type") == "supplier_payments", F.col("amount_zar"))).alias("supplier_payments"),
        ),
        fx.groupBy("entity_name").agg(
            F.sum(F.when(inbound, F.col("value_zar"))).alias("inflows"),
            F.nullif(F.count(F.when(inbound, F.col("value_zar"))), F.lit(0)).alias("txn_count"),
            F.nullif(F.count_distinct(F.when(inbound, F.col("counterparty_country"))), F.lit(0)).alias("n_countries"),
        ),
    ]
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return every.groupBy("entity_name").agg(*[F.max(c).alias(c) for c in every.columns if c != "entity_name"])


def pillar_spend_by_year(ledgers: dict[str, DataFrame], windows: DataFrame,
                         lo: dt.date = DATA_START, hi: dt.date = DATA_END) -> DataFrame:
    """Internal flow per client, clipped fiscal window and pillar; empty windows give zeros.

    Rows outside ``lo`` to ``hi`` lie in no clipped window, so the scan already leaves them out.
    """
    rows = _normalized_amounts(ledgers, lo, hi)
    daily = rows.groupBy("entity_name", "date", "pillar_key").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")
    )
    clipped = clip_windows(windows, lo, hi)
    assigned = assign_fiscal_year(daily, clipped)
    keys = ["entity_name", "fiscal_year", "window_start", "window_end", "pillar_key"]
    sums = assigned.groupBy(*keys).agg(F.sum("amount").alias("s"), F.sum("n").alias("c"))
    grid = clipped.withColumn("pillar_key", F.explode(F.array(*[F.lit(k) for k in PILLAR_KEYS])))
    out = grid.join(sums, keys, "left")
    return out.select(
        "entity_name", "fiscal_year", "pillar_key", "window_start", "window_end", "partial_window",
        "window_days",
        _zero(F.col("s")).alias("internal_spend_zar"),
        F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("transaction_count"),
    )


def pillar_panel(by_year: DataFrame) -> DataFrame:
    """One row per client and fiscal year; a year with two windows averages them."""
    aggs = [
        F.avg(F.when(F.col("pillar_key") == p.key, F.col("internal_spend_zar"))).alias(f"spend_{p.short}")
        for p in PILLARS
    ]
    wide = by_year.groupBy("entity_name", "fiscal_year").agg(
        *aggs, F.bool_or("partial_window").alias("partial_window")
    )
    shorts = [p.short for p in PILLARS]
    return wide.select(
        "entity_name", "fiscal_year", *[f"spend_{s}" for s in shorts],
        (F.col("spend_tb") + F.col("spend_twc") + F.col("spend_fcb")).alias("total_spend"),
        "partial_window",
    )


def approx_country_reach(fx: DataFrame, windows: DataFrame, log_buckets: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct inbound countries per client and fiscal year.

    Same rows and windows as ``gold_cross_border``. A sketch ignores repeated
    rows, so ``fx`` needs no deduplication: one pass makes a sketch per client and day, and
    each fiscal year merges the sketches of its days, in fixed memory per group.
    """
    country = F.when(F.col("direction") == "inbound", F.col("counterparty_country"))
    daily = fx.groupBy("entity_name", "date").agg(F.hll_sketch_agg(country, log_buckets).alias("countries"))
    return assign_fiscal_year(daily, windows).groupBy("entity_name", F.col("fiscal_year").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("countries")).alias("approx_n_countries")
    )
