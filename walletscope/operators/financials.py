"""Statement figures: client names, currency conversion, panel and snapshot.

Statement figures arrive keyed by a lower-case canonical client key. The
alias table maps folder or alias text to that key and the key to the
display name the ledgers use. All lookups here are at client grain; the
rate and alias tables are tiny dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BASE_CURRENCY, MONEY_FIELDS, VINTAGE_CURRENT_FROM
from ..functions import round_half_even


def display_names(aliases: DataFrame) -> DataFrame:
    """``(canonical, display_name)``: the smallest non-NULL display name per key."""
    return aliases.groupBy("canonical").agg(F.min("display_name").alias("display_name"))


def with_entity_name(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``entity_name`` = display name of ``canonical``, else the key itself."""
    names = display_names(aliases)
    return df.join(names, "canonical", "left").withColumn(
        "entity_name", F.coalesce("display_name", "canonical")
    ).drop("display_name")


def canonicalize_entities(files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve report folders to canonical keys and display names.

    A folder resolves when its lower-cased text equals an alias exactly
    (no trimming); unknown folders are skipped. The display name is the
    smallest non-NULL one for the key, else the key.
    """
    resolved = files.select("doc_id", "folder", F.lower("folder").alias("alias")).join(
        aliases.select("alias", "canonical"), "alias", "inner"
    )
    names = display_names(aliases)
    return resolved.join(names, "canonical", "left").select(
        "doc_id", "folder", "canonical", F.coalesce("display_name", "canonical").alias("entity_name")
    )


def convert_currency(figures: DataFrame, rates: DataFrame, fields=MONEY_FIELDS,
                     base_currency: str = BASE_CURRENCY) -> DataFrame:
    """Add ``fx_rate_to_zar``, ``fx_rate_date`` and ``<f>_m`` / ``<f>_zar_m`` per money field.

    The rate is looked up by the trimmed, upper-cased currency. Converted
    figures are rounded half-even to one decimal; a missing value or rate
    gives NULL. The rate date is kept only for a found, non-base rate.
    """
    r = rates.select(
        F.col("currency").alias("_rate_ccy"),
        F.col("rate_to_zar").alias("fx_rate_to_zar"),
        F.col("rate_date").alias("_rate_date"),
    )
    joined = figures.join(r, F.upper(F.trim(figures["currency"])) == r["_rate_ccy"], "left")
    out = joined.withColumn(
        "fx_rate_date",
        F.when(
            F.col("fx_rate_to_zar").isNotNull() & (F.col("_rate_ccy") != base_currency),
            F.col("_rate_date"),
        ),
    )
    for f in fields:
        out = out.withColumn(f"{f}_m", F.col(f)).withColumn(
            f"{f}_zar_m", round_half_even(F.col(f) * F.col("fx_rate_to_zar"), 1)
        )
    return out.drop("_rate_ccy", "_rate_date")


PANEL_COLUMNS = (
    ["entity_name", "canonical", "fiscal_year", "currency", "fx_rate_to_zar", "fx_rate_date"]
    + [c for f in MONEY_FIELDS for c in (f"{f}_m", f"{f}_zar_m")]
    + ["foreign_revenue_pct", "fiscal_year_end", "source_file"]
)


def financial_panel(figures: DataFrame, aliases: DataFrame, rates: DataFrame,
                    base_currency: str = BASE_CURRENCY) -> DataFrame:
    """Client-year panel of statement figures in reporting currency and rand millions.

    One row per distinct figures row, with the client's display name.
    """
    distinct = figures.dropDuplicates()
    named = with_entity_name(distinct, aliases)
    converted = convert_currency(named, rates, base_currency=base_currency)
    return converted.select(*PANEL_COLUMNS)


def vintage_flag(year_col, current_from: int = VINTAGE_CURRENT_FROM):
    """``unknown`` without a year, ``current`` from ``current_from`` on, else ``stale``."""
    y = F.col(year_col) if isinstance(year_col, str) else year_col
    return F.when(y.isNull(), F.lit("unknown")).when(y >= current_from, F.lit("current")).otherwise(F.lit("stale"))


SNAPSHOT_MONEY = ("revenue", "cost_of_sales", "trade_receivables", "trade_payables", "inventory")


def financial_snapshot(panel: DataFrame, current_from: int = VINTAGE_CURRENT_FROM) -> DataFrame:
    """Latest fiscal year per client, the top-down model's financial input.

    Ties within the latest year go to the smallest source file, then the
    larger rand revenue (NULL last). Client grain, so the window is small.
    """
    w = Window.partitionBy("entity_name").orderBy(
        F.col("fiscal_year").desc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("revenue_zar_m").desc_nulls_last(),
    )
    latest = panel.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return latest.select(
        "entity_name",
        "fiscal_year",
        vintage_flag("fiscal_year", current_from).alias("data_vintage_flag"),
        "currency",
        *[F.col(f"{f}_zar_m") for f in SNAPSHOT_MONEY],
    )


WORKING_CAPITAL = ("trade_receivables_zar_m", "trade_payables_zar_m", "inventory_zar_m")
INCOME = ("revenue_zar_m", "cost_of_sales_zar_m", "operating_expenses_zar_m", "fx_gains_losses_zar_m")
GEOGRAPHY = ("foreign_revenue_pct",)
COMMON = ("entity_name", "fiscal_year", "currency")


def project_columns(df: DataFrame, common, group, types: dict | None = None) -> DataFrame:
    """Select ``common + group``; a column missing from ``df`` becomes a typed NULL."""
    types = types or {}
    present = set(df.columns)
    cols = []
    for c in list(common) + list(group):
        cols.append(F.col(c) if c in present else F.lit(None).cast(types.get(c, "double")).alias(c))
    return df.select(*cols)


def split_columns(panel: DataFrame) -> dict[str, DataFrame]:
    """Subject tables of the panel sharing the common columns, plus a copy without source notes."""
    types = {"entity_name": "string", "fiscal_year": "int", "currency": "string"}
    return {
        "working_capital": project_columns(panel, COMMON, WORKING_CAPITAL, types),
        "income": project_columns(panel, COMMON, INCOME, types),
        "geography": project_columns(panel, COMMON, GEOGRAPHY, types),
        "panel_without_sources": panel.drop("fiscal_year_end", "source_file"),
    }


def backfill_panel(panel: DataFrame, snapshot: DataFrame, allowed: DataFrame, year: int) -> DataFrame:
    """Add snapshot figures as ``year`` rows for allow-listed clients lacking that year.

    ``allowed`` holds an ``entity_name`` column. Added rows carry the
    snapshot's rand figures and, as ``figures_year``, the year these are from;
    foreign %, operating expenses and FX gains stay NULL because the snapshot
    does not hold them. Existing rows pass through.
    """
    have_year = panel.filter(F.col("fiscal_year") == year).select("entity_name").distinct()
    candidates = snapshot.join(allowed.select("entity_name").distinct(), "entity_name", "left_semi").join(
        have_year, "entity_name", "left_anti"
    )
    added = candidates.select(
        "entity_name",
        F.lit(year).cast("int").alias("fiscal_year"),
        "currency",
        *[F.col(f"{f}_zar_m") for f in SNAPSHOT_MONEY],
        F.lit(True).alias("backfilled"),
        F.col("fiscal_year").alias("figures_year"),
    )
    existing = panel.withColumn("backfilled", F.lit(False)).withColumn("figures_year", F.col("fiscal_year"))
    return existing.unionByName(added, allowMissingColumns=True)


def assemble_financials(panel: DataFrame, audit: DataFrame) -> DataFrame:
    """Statement panel rows enriched with the report chosen for the client and year.

    ``audit`` is the report-selection audit (one row per folder and target
    year, with the folder's canonical key and the chosen file). Several
    folders can resolve to one client; the first folder by name is used.
    Panel columns win name clashes; ``content_year`` is the year detected
    in the chosen file's name.
    """
    picked = (
        audit.filter(F.col("canonical").isNotNull())
        .groupBy("canonical", "target_year")
        .agg(F.min(F.struct(
            "folder", "doc_id", "file_name", "method", "year_detected", "has_text", "narrowed", "full_dump",
        )).alias("_a"))
        .select(
            "canonical", F.col("target_year").alias("fiscal_year"),
            F.col("_a.folder").alias("report_folder"), F.col("_a.doc_id").alias("report_doc_id"),
            F.col("_a.file_name").alias("report_file"), F.col("_a.method").alias("selection_method"),
            F.col("_a.year_detected").alias("content_year"), F.col("_a.has_text").alias("report_has_text"),
            F.col("_a.narrowed").alias("report_pages_narrowed"), F.col("_a.full_dump").alias("report_full_dump"),
        )
    )
    return panel.join(picked, ["canonical", "fiscal_year"], "left")
