"""Anomaly rules over the top-down wallet model.

Each rule returns ``(entity_name, pillar, rule, detail)`` rows; ``pillar`` is
``'1'``, ``'2'``, ``'3'`` or ``'blended'``. Peer statistics and the gap
quantile are one-row (or one-row-per-tier) aggregates joined back with a
broadcast: their size is fixed by the number of tiers, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .selection import exact_quantiles

from ..config import PILLARS

OUTPUT = ("entity_name", "pillar", "rule", "detail")
OUTLIER_TIERS = ("moderate", "low")


def _fmt(c, digits: int = 1):
    return F.coalesce(F.format_number(c, digits), F.lit("n/a"))


def _pillar_cells(model: DataFrame) -> DataFrame:
    cells = [
        F.struct(
            F.lit(str(p.number)).alias("pillar"),
            F.col(f"internal_p{p.number}").alias("internal"),
            F.col(f"wallet_p{p.number}").alias("wallet"),
            F.col(f"share_pct_p{p.number}").alias("share_pct"),
            F.col(f"flag_p{p.number}").alias("flag"),
        )
        for p in PILLARS
    ]
    return model.select("entity_name", F.explode(F.array(*cells)).alias("c")).select("entity_name", "c.*")


def proxy_breakdown(model: DataFrame) -> DataFrame:
    """Pillars whose internal flow exceeds the statement wallet."""
    cells = _pillar_cells(model).filter(F.col("flag") == "exceeds")
    return cells.select(
        "entity_name", "pillar", F.lit("proxy_breakdown").alias("rule"),
        F.concat(
            F.lit("internal flow R"), _fmt(F.col("internal")), F.lit("m exceeds wallet R"), _fmt(F.col("wallet")),
            F.lit("m (share "), _fmt(F.col("share_pct")), F.lit("%)"),
        ).alias("detail"),
    )


def wallet_unavailable(model: DataFrame) -> DataFrame:
    """Pillars without a statement wallet, even when their flow is zero."""
    cells = _pillar_cells(model).filter(F.col("wallet").isNull())
    return cells.select(
        "entity_name", "pillar", F.lit("wallet_unavailable").alias("rule"),
        F.concat(F.lit("no statement proxy; internal flow R"), _fmt(F.col("internal")), F.lit("m")).alias("detail"),
    )


def reliability_insufficient(model: DataFrame) -> DataFrame:
    """Clients whose tier is ``insufficient`` (no pillar-1 wallet)."""
    return model.filter(F.col("tier") == "insufficient").select(
        "entity_name", F.lit("blended").alias("pillar"), F.lit("reliability_insufficient").alias("rule"),
        F.lit("no revenue figure, so no pillar 1 wallet or blended share").alias("detail"),
    )


def scale_mismatch(model: DataFrame, q: float = 0.75) -> DataFrame:
    """Low-reliability clients whose total gap reaches the ``q`` quantile of all gaps.

    The quantile is exact and linearly interpolated over all non-NULL gaps.
    """
    gaps = model.select(F.lit("gap").alias("key"), F.col("total_gap").alias("v"))
    threshold = F.lit(exact_quantiles(gaps, q).get("gap")).cast("double")
    j = model.filter((F.col("tier") == "low") & (F.col("total_gap") >= threshold)).withColumn("_q", threshold)
    return j.select(
        "entity_name", F.lit("blended").alias("pillar"), F.lit("scale_mismatch_low_reliability").alias("rule"),
        F.concat(
            F.lit("gap R"), _fmt(F.col("total_gap")), F.lit("m at or above the "), F.lit(str(q)),
            F.lit(" quantile R"), _fmt(F.col("_q"), 2), F.lit("m with currency "), F.coalesce("currency", F.lit("unknown")),
        ).alias("detail"),
    )


def peer_outliers(model: DataFrame, z: float = 1.5, tiers=OUTLIER_TIERS) -> DataFrame:
    """Blended shares more than ``z`` sample deviations from their tier's mean."""
    rows = model.filter(F.col("tier").isin(*tiers) & F.col("blended_share_pct").isNotNull())
    stats = rows.groupBy("tier").agg(
        F.avg("blended_share_pct").alias("_mean"), F.stddev_samp("blended_share_pct").alias("_sd")
    ).filter(F.col("_sd").isNotNull() & (F.col("_sd") > 0))
    j = rows.join(F.broadcast(stats), "tier").withColumn(
        "_z", (F.col("blended_share_pct") - F.col("_mean")) / F.col("_sd")
    ).filter(F.abs(F.col("_z")) > z)
    return j.select(
        "entity_name", F.lit("blended").alias("pillar"),
        F.when(F.col("_z") > 0, F.lit("statistical_outlier_high")).otherwise(F.lit("statistical_outlier_low")).alias("rule"),
        F.concat(
            F.lit("blended share "), _fmt(F.col("blended_share_pct")), F.lit("% vs "), F.col("tier"),
            F.lit(" peer mean "), _fmt(F.col("_mean")), F.lit("% (z="), _fmt(F.col("_z"), 2), F.lit(")"),
        ).alias("detail"),
    )


def detect_anomalies(model: DataFrame, q: float = 0.75, z: float = 1.5) -> DataFrame:
    """All rules, one row per firing (client, pillar, rule)."""
    parts = [
        proxy_breakdown(model),
        wallet_unavailable(model),
        reliability_insufficient(model),
        scale_mismatch(model, q),
        peer_outliers(model, z),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A client with several model rows, such as two sector spellings, still fires once.
    return out.groupBy("entity_name", "pillar", "rule").agg(
        F.array_join(F.array_sort(F.collect_set("detail")), "; ").alias("detail")
    ).select(*OUTPUT)


def anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Firings and affected clients per rule that fires."""
    return anomalies.groupBy("rule").agg(
        F.count(F.lit(1)).alias("firings"), F.count_distinct("entity_name").alias("affected_clients")
    )
