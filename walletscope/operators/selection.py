"""Exact quantiles of columns of any length, without gathering a column in one place."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that may be sorted together once a range of values is narrow enough.
SORTED_ROWS = 100_000
CUTS = [i / 50 for i in range(51)]


def exact_quantiles(values: DataFrame, fraction: float, sorted_rows: int = SORTED_ROWS) -> dict:
    """The interpolated quantile of column ``v`` for each of a few values of ``key``.

    NULL and NaN don't count; a key without other values is absent.
    """
    usable = values.where(F.col("v").isNotNull() & ~F.isnan("v")).select("key", F.col("v").cast("double").alias("v"))
    counts = {row.key: row["count"] for row in usable.groupBy("key").count().collect()}
    if max(counts.values(), default=0) <= sorted_rows:  # narrow enough as they are
        return {row.key: row.value for row in usable.groupBy("key").agg(F.percentile("v", F.lit(fraction)).alias("value")).collect()}
    ranks = {key: fraction * (n - 1) for key, n in counts.items()}
    wanted = {(key, i) for key, r in ranks.items() for i in (math.floor(r), math.ceil(r))}
    found = _values_at(usable, wanted, counts, sorted_rows)
    out = {}
    for key, r in ranks.items():
        a, b = found[key, math.floor(r)], found[key, math.ceil(r)]
        out[key] = a if a == b else (1 - r % 1) * a + (r % 1) * b
    return out


def _values_at(usable: DataFrame, wanted: set, counts: dict, sorted_rows: int) -> dict:
    """The value at each wanted (key, rank from 0) in sorted order.

    Each round estimates cut points within a rank's range and counts the rows on and between
    them. The rank then lies on a cut point, which is its value, or between two, which
    are its next range. Counts are exact, so a poor estimate costs a round, never the result.
    """
    spark, found = usable.sparkSession, {}
    # Open ranges (low, high) with the rows up to ``low`` and those inside.
    ranges = {item: (-math.inf, math.inf, 0, counts[item[0]]) for item in wanted}
    bounds_schema = usable.select("key", F.lit(0).cast("long").alias("rank"), F.col("v").alias("low"), F.col("v").alias("high")).schema

    def within(items) -> DataFrame:
        bounds = spark.createDataFrame([(*item, *ranges[item][:2]) for item in items], bounds_schema)
        first_round = F.col("low") == -math.inf  # infinite values lie inside, too
        inside = ((F.col("v") > F.col("low")) & (F.col("v") < F.col("high"))) | first_round & (F.col("high") == math.inf)
        return usable.join(F.broadcast(bounds), "key").where(inside)

    while wide := [item for item, r in ranges.items() if r[3] > sorted_rows]:
        rows = within(wide)
        cuts = {(r.key, r["rank"]): sorted(set(r.cuts)) for r in rows.groupBy("key", "rank").agg(F.percentile_approx("v", CUTS, 1000).alias("cuts")).collect()}
        points = spark.createDataFrame([(*item, c) for item, c in cuts.items()], usable.select("key", F.lit(0).cast("long").alias("rank"), F.array("v").alias("cuts")).schema)
        passed = F.size(F.filter("cuts", lambda c: c < F.col("v"))).alias("passed")
        placed = rows.join(F.broadcast(points), ["key", "rank"]).select("key", "rank", passed, F.array_contains("cuts", F.col("v")).alias("on"))
        sizes = {(r.key, r["rank"], r.passed, r.on): r["count"] for r in placed.groupBy("key", "rank", "passed", "on").count().collect()}
        for item in wide:
            low, high, before, _ = ranges.pop(item)
            for i, cut in enumerate([*cuts[item], high]):
                between, on = sizes.get((*item, i, False), 0), sizes.get((*item, i, True), 0)
                if item[1] < before + between:
                    ranges[item] = (low, cut, before, between)
                    break
                if item[1] < before + between + on:
                    found[item] = cut
                    break
                low, before = cut, before + between + on
    if ranges:
        at = spark.createDataFrame([(*item, item[1] - r[2] + 1) for item, r in ranges.items()], usable.select("key", F.lit(0).cast("long").alias("rank"), F.lit(0).alias("at")).schema)
        ordered = within(ranges).groupBy("key", "rank").agg(F.array_sort(F.collect_list("v")).alias("vs")).join(F.broadcast(at), ["key", "rank"])
        found |= {(r.key, r["rank"]): r.v for r in ordered.select("key", "rank", F.element_at("vs", F.col("at")).alias("v")).collect()}
    return found
