"""Data-quality profiling of the raw ledgers.

Each profile is one aggregate pass (plus one grouping where it needs
distinct rows or ids), and each reads only the columns it needs, which the
Parquet scan prunes. Results are long tables keyed by ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import (
    CHANNELS, CORRIDOR_TYPES, DATA_END, DATA_START, INSTRUMENT_TYPES, LEDGER_BY_NAME, LEG_TYPES,
    MAX_TENOR_DAYS, PAYMENT_DIRECTIONS, TRADE_DIRECTIONS, TRADE_STATUSES, BASE_CURRENCY,
)
from ..functions import fold_name, round_half_even


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union of frames with the same columns, matched by name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _explode_structs(df: DataFrame, structs, keep=()) -> DataFrame:
    return df.select(*keep, F.explode(F.array(*structs)).alias("_s")).select(*keep, "_s.*")


def profile_columns(ledger: str, df: DataFrame) -> DataFrame:
    """Per column: Spark type name, NULL count and NULL % (2 dp); empty strings are not NULL."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(t.lower()).alias("data_type"),
            F.col(f"_n{i}").cast("bigint").alias("null_count"),
            F.lit(i).alias("_pos"),
        )
        for i, (c, t) in enumerate(df.dtypes)
    ]
    long = _explode_structs(one, structs, keep=["_rows"])
    return long.select(
        F.lit(ledger).alias("ledger"),
        "column_name",
        "data_type",
        "null_count",
        F.when(F.col("_rows") > 0, round_half_even(F.col("null_count") * 100.0 / F.col("_rows"), 2))
        .otherwise(F.lit(0.0))
        .alias("null_pct"),
    )


def profile_dates(ledger: str, df: DataFrame, start: dt.date = DATA_START, end: dt.date = DATA_END) -> DataFrame:
    """Row count, first and last date, and rows dated outside ``[start, end]``."""
    d = F.col("date")
    return df.agg(
        F.lit(ledger).alias("ledger"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
        F.count_if((d < F.lit(start)) | (d > F.lit(end))).cast("bigint").alias("outside_window"),
    )


def _distinct_with_counts(df: DataFrame) -> DataFrame:
    """Distinct rows (all columns, NULLs equal) with their multiplicity ``_n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def profile_duplicates(ledger: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows and surplus repeated rows."""
    d = _distinct_with_counts(df)
    return d.agg(
        F.lit(ledger).alias("ledger"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def profile_key_reuse(ledger: str, df: DataFrame, id_col: str | None = None) -> DataFrame:
    """How often the record id is reused: ids, rows involved, surplus rows, true reuse.

    Distinct rows are counted first, then grouped by id, so an id repeated
    only by exact copies of one row is told apart from a truly reused id.
    """
    id_col = id_col or LEDGER_BY_NAME[ledger].id_col
    per_id = (
        _distinct_with_counts(df)
        .filter(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    )
    return per_id.agg(
        F.lit(ledger).alias("ledger"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("reused_ids"),
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).cast("bigint").alias("rows_in_reused"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"),
        F.count_if(F.col("_distinct") >= 2).cast("bigint").alias("reused_ids_distinct_rows"),
    )


def _rule(name: str, value_col: str, violated, max_of=None):
    v = F.col(value_col)
    return (
        name,
        F.count_if(v.isNotNull() & violated).alias(f"{name}__v"),
        F.count_if(v.isNull()).alias(f"{name}__n"),
        (F.max(max_of) if max_of is not None else F.lit(None).cast("bigint")).alias(f"{name}__m"),
    )


def ledger_rules(ledger: str) -> list:
    """Validation rules of a ledger: ``(name, violations, nulls, max)`` aggregate triples."""
    amount = LEDGER_BY_NAME[ledger].amount_col
    rules = [_rule("amount_nonpositive", amount, F.col(amount) <= 0)]
    if ledger == "payment_legs":
        rules += [
            _rule("direction_off_list", "direction", ~F.col("direction").isin(*PAYMENT_DIRECTIONS)),
            _rule("leg_type_off_list", "leg_type", ~F.col("leg_type").isin(*LEG_TYPES)),
            _rule("channel_off_list", "channel", ~F.col("channel").isin(*CHANNELS)),
        ]
    elif ledger == "fx_payments":
        rules += [
            _rule("direction_off_list", "direction", ~F.col("direction").isin(*PAYMENT_DIRECTIONS)),
            _rule("corridor_off_list", "corridor_type", ~F.col("corridor_type").isin(*CORRIDOR_TYPES)),
            _rule("country_blank", "counterparty_country", F.trim(F.col("counterparty_country")) == ""),
        ]
    elif ledger == "trade_instruments":
        t = F.col("tenor_days")
        rules += [
            _rule("direction_off_list", "direction", ~F.col("direction").isin(*TRADE_DIRECTIONS)),
            _rule("instrument_off_list", "instrument_type", ~F.col("instrument_type").isin(*INSTRUMENT_TYPES)),
            _rule("status_off_list", "status", ~F.col("status").isin(*TRADE_STATUSES)),
            _rule("tenor_out_of_range", "tenor_days", (t <= 0) | (t > MAX_TENOR_DAYS), max_of=t.cast("bigint")),
        ]
    return rules


def check_rules(ledger: str, df: DataFrame) -> DataFrame:
    """Violations per rule among non-NULL values, with NULLs counted apart; one row per rule."""
    rules = ledger_rules(ledger)
    one = df.agg(*[a for r in rules for a in r[1:]])
    structs = [
        F.struct(
            F.lit(r[0]).alias("rule"),
            F.col(f"{r[0]}__v").cast("bigint").alias("violations"),
            F.col(f"{r[0]}__n").cast("bigint").alias("nulls"),
            F.col(f"{r[0]}__m").cast("bigint").alias("max_value"),
        )
        for r in rules
    ]
    return _explode_structs(one, structs).select(F.lit(ledger).alias("ledger"), "rule", "violations", "nulls", "max_value")


CATEGORY_COLUMNS = {"payment_legs": "currency", "fx_payments": "currency_pair", "trade_instruments": "status"}


def value_counts(ledger: str, df: DataFrame, column: str | None = None) -> DataFrame:
    """Distinct stored values (NULL included) and their row counts."""
    column = column or CATEGORY_COLUMNS[ledger]
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(
        F.lit(ledger).alias("ledger"), F.lit(column).alias("column_name"), "value", "count"
    )


def profile_currency(payment_legs: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Currency verdict: ``consistent``, ``case_variants`` or ``foreign`` (NULL counts as foreign)."""
    c = F.col("currency")
    one = payment_legs.agg(
        F.count_distinct(c).cast("bigint").alias("distinct_spellings"),
        F.count_if((c != base) & (F.upper(c) == base)).cast("bigint").alias("case_variant_rows"),
        F.count_if(c.isNull() | (F.upper(c) != base)).cast("bigint").alias("foreign_rows"),
    )
    return one.withColumn(
        "verdict",
        F.when(F.col("foreign_rows") > 0, F.lit("foreign"))
        .when(F.col("case_variant_rows") > 0, F.lit("case_variants"))
        .otherwise(F.lit("consistent")),
    )


def maturity_overrun(trade: DataFrame, end: dt.date = DATA_END) -> DataFrame:
    """Instruments whose date plus tenor falls after ``end``; NULL tenors are not counted."""
    return trade.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.date_add(F.col("date"), F.col("tenor_days")) > F.lit(end)).cast("bigint").alias("overrun"),
    )


def check_one_to_one(ledger: str, df: DataFrame, a: str = "entity_id", b: str = "entity_name") -> DataFrame:
    """Whether ``a`` and ``b`` map one to one over distinct non-NULL pairs."""
    pairs = df.select(a, b).filter(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct()
    many_b = pairs.groupBy(a).agg(F.count(F.lit(1)).alias("_k")).agg(F.count_if(F.col("_k") > 1).alias("x"))
    many_a = pairs.groupBy(b).agg(F.count(F.lit(1)).alias("_k")).agg(F.count_if(F.col("_k") > 1).alias("y"))
    j = many_b.withColumn("_j", F.lit(1)).join(F.broadcast(many_a.withColumn("_j", F.lit(1))), "_j")
    return j.select(
        F.lit(ledger).alias("ledger"),
        F.col("x").cast("bigint").alias("ids_with_many_names"),
        F.col("y").cast("bigint").alias("names_with_many_ids"),
        ((F.col("x") == 0) & (F.col("y") == 0)).alias("one_to_one"),
    )


def entity_coverage(ledger: str, df: DataFrame, master: DataFrame) -> DataFrame:
    """Master names matched, missing from the ledger, and ledger names extra to the master."""
    names = df.select(F.col("entity_name").alias("_l")).filter(F.col("_l").isNotNull()).distinct()
    m = master.select(F.col("entity_name").alias("_m")).filter(F.col("_m").isNotNull()).distinct()
    j = names.join(m, names["_l"] == m["_m"], "full_outer")
    return j.select(
        F.lit(ledger).alias("ledger"),
        F.coalesce("_l", "_m").alias("entity_name"),
        F.when(F.col("_l").isNotNull() & F.col("_m").isNotNull(), F.lit("matched"))
        .when(F.col("_m").isNotNull(), F.lit("missing"))
        .otherwise(F.lit("extra"))
        .alias("status"),
    )


def near_match_names(ledger_names: DataFrame, master: DataFrame) -> DataFrame:
    """Extra names equal to a master name after case folding and white-space collapse.

    Advisory only: the match is an equi-join on the folded name.
    """
    m = master.select(F.col("entity_name").alias("master_name")).filter(F.col("master_name").isNotNull()).distinct()
    extra = (
        ledger_names.select(F.col("entity_name").alias("extra_name"))
        .filter(F.col("extra_name").isNotNull())
        .distinct()
        .join(m, F.col("extra_name") == F.col("master_name"), "left_anti")
    )
    return (
        extra.withColumn("_k", fold_name("extra_name"))
        .join(m.withColumn("_k", fold_name("master_name")), "_k")
        .select("extra_name", "master_name")
        .distinct()
    )


def cross_dataset_consistency(ledgers: dict[str, DataFrame]) -> DataFrame:
    """Per client id: ledgers it is missing from, else whether its (name, sector) sets differ."""
    names = list(ledgers)
    pairs = union_all([
        df.select(F.lit(n).alias("ledger"), "entity_id", "entity_name", "sector")
        .filter(F.col("entity_id").isNotNull())
        .distinct()
        for n, df in ledgers.items()
    ])
    per_ledger = pairs.groupBy("entity_id", "ledger").agg(
        F.array_sort(F.collect_set(F.struct("entity_name", "sector"))).alias("_set")
    )
    per_id = per_ledger.groupBy("entity_id").agg(
        F.collect_set("ledger").alias("_present"), F.count_distinct("_set").alias("_variants")
    )
    missing = F.array_sort(F.array_except(F.array(*[F.lit(n) for n in names]), F.col("_present")))
    return per_id.select(
        "entity_id",
        missing.alias("missing_from"),
        F.when(F.size(missing) > 0, F.lit("missing"))
        .when(F.col("_variants") > 1, F.lit("mismatch"))
        .otherwise(F.lit("consistent"))
        .alias("status"),
    )


def approx_distinct_ids(ledger: str, df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows with HyperLogLog estimates of distinct ids and distinct whole rows.

    One pass with no shuffle of rows: only fixed-size sketches are merged.
    A whole row is hashed with 64-bit xxHash over all columns.
    """
    id_col = LEDGER_BY_NAME[ledger].id_col
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns], F.lit(len(df.columns)))
    return df.agg(
        F.lit(ledger).alias("ledger"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(F.col(id_col), rsd).cast("bigint").alias("approx_distinct_ids"),
        F.approx_count_distinct(row_hash, rsd).cast("bigint").alias("approx_distinct_rows"),
    )


def late_arrival_audit(ledger: str, df: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per arrival month: rows, rows loaded more than ``grace_days`` after their date, largest lag."""
    due = F.to_timestamp(F.date_add(F.col("date"), grace_days + 1))
    late = F.col("loaded_at") >= due
    lag = F.datediff(F.to_date(F.col("loaded_at")), F.col("date"))
    return df.groupBy(F.trunc(F.col("loaded_at"), "month").alias("arrival_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
    ).select(F.lit(ledger).alias("ledger"), "arrival_month", "rows", "late_rows", "max_lag_days")
