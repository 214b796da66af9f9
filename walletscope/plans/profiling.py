"""Profiling jobs over the raw ledgers, each returning one long table keyed by ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LEDGERS
from ..operators import profiling as pr
from ..operators import flows
from .workspace import Workspace


def _per_ledger(spark: SparkSession, root: str, fn) -> DataFrame:
    ws = Workspace.for_root(spark, root)
    return pr.union_all([fn(spec.name, ws.ledgers[spec.name]) for spec in LEDGERS])


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Declared type, NULL count and NULL % of every ledger column."""
    return _per_ledger(spark, root, pr.profile_columns)


def profile_dates(spark: SparkSession, root: str) -> DataFrame:
    """Row count, date range and rows outside the data window per ledger."""
    ws = Workspace.for_root(spark, root)
    p = ws.params
    return pr.union_all([pr.profile_dates(s.name, ws.ledgers[s.name], p.data_start, p.data_end) for s in LEDGERS])


def profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exactly repeated rows per ledger."""
    return _per_ledger(spark, root, pr.profile_duplicates)


def profile_key_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Record-id reuse per ledger."""
    return _per_ledger(spark, root, pr.profile_key_reuse)


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations per ledger and rule, NULLs reported apart."""
    return _per_ledger(spark, root, pr.check_rules)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of the categorical code column of each ledger."""
    return _per_ledger(spark, root, pr.value_counts)


def profile_currency(spark: SparkSession, root: str) -> DataFrame:
    """Currency verdict of the payment ledger."""
    ws = Workspace.for_root(spark, root)
    return pr.profile_currency(ws.inputs.payment_legs, ws.params.base_currency)


def maturity_overrun(spark: SparkSession, root: str) -> DataFrame:
    """Trade instruments maturing after the data window."""
    ws = Workspace.for_root(spark, root)
    return pr.maturity_overrun(ws.inputs.trade_instruments, ws.params.data_end)


def check_one_to_one(spark: SparkSession, root: str) -> DataFrame:
    """Whether client id and name map one to one in each ledger."""
    return _per_ledger(spark, root, pr.check_one_to_one)


def entity_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Statement client names matched, missing or extra per ledger."""
    ws = Workspace.for_root(spark, root)
    master = ws.snapshot.select("entity_name")
    return pr.union_all([pr.entity_coverage(s.name, ws.ledgers[s.name], master) for s in LEDGERS])


def near_match_names(spark: SparkSession, root: str) -> DataFrame:
    """Master-name suggestions for extra ledger names differing only in case or spacing."""
    ws = Workspace.for_root(spark, root)
    names = pr.union_all([ws.ledgers[s.name].select("entity_name") for s in LEDGERS])
    return pr.near_match_names(names, ws.snapshot.select("entity_name"))


def cross_dataset_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per client id: presence in all ledgers and agreement of name and sector."""
    return pr.cross_dataset_consistency(Workspace.for_root(spark, root).ledgers)


def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct ids and distinct rows per ledger, for screening at scale."""
    return _per_ledger(spark, root, pr.approx_distinct_ids)


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and late rows per ledger and arrival month."""
    return _per_ledger(spark, root, pr.late_arrival_audit)


def approx_country_reach(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct inbound countries per client and fiscal year."""
    ws = Workspace.for_root(spark, root)
    return flows.approx_country_reach(ws.inputs.fx_payments, ws.windows)


def profile_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Full data-quality profile of the ledgers as one long ``(ledger, check, item, value)`` table.

    Gathers the column, date, duplicate, id-reuse, rule, category, currency,
    one-to-one and coverage profiles; values are rendered as text.
    """
    ws = Workspace.for_root(spark, root)
    parts = []

    def add(df: DataFrame, check: str, item_cols, value_cols):
        """One row per value of each profile row; the profile itself is computed once."""
        about = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in item_cols]
        values = F.array(*[
            F.struct(F.concat_ws(".", *([F.concat_ws(":", *about)] if about else []), F.lit(v)).alias("item"),
                     F.col(v).cast("string").alias("value"))
            for v in value_cols
        ])
        ledger = F.col("ledger") if "ledger" in df.columns else F.lit("payment_legs").alias("ledger")
        parts.append(df.select(ledger, F.lit(check).alias("check"), F.inline(values)))

    add(profile_columns(spark, root), "columns", ["column_name"], ["data_type", "null_count", "null_pct"])
    add(profile_dates(spark, root), "dates", [], ["rows", "min_date", "max_date", "outside_window"])
    add(profile_duplicates(spark, root), "duplicates", [], ["rows", "distinct_rows", "duplicate_rows"])
    add(profile_key_reuse(spark, root), "id_reuse", [],
        ["reused_ids", "rows_in_reused", "surplus_rows", "reused_ids_distinct_rows"])
    add(check_rules(spark, root), "rules", ["rule"], ["violations", "nulls", "max_value"])
    add(value_counts(spark, root), "categories", ["column_name", "value"], ["count"])
    add(profile_currency(spark, root), "currency", [], ["distinct_spellings", "case_variant_rows", "foreign_rows", "verdict"])
    add(check_one_to_one(spark, root), "one_to_one", [], ["ids_with_many_names", "names_with_many_ids", "one_to_one"])
    cov = entity_coverage(spark, root).groupBy("ledger", "status").agg(F.count(F.lit(1)).alias("clients"))
    add(cov, "coverage", ["status"], ["clients"])
    return pr.union_all(parts)
