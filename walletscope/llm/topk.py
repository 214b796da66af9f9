"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors become sparse impact lists of whole numbers: component ``x`` counts as
``floor(scale * x)``. Vectors are laid out in an order that puts alike ones side
by side and cut into blocks of neighbours. For each dimension a block
keeps the largest and smallest value in it; summed over a query's dimensions
they bound the score of every vector in the block. A query visits blocks in the
order of their bounds, scores a block's vectors from its forward index, and stops
when the next bound is below its k-th best score so far.

Work is dealt out in cells: a batch of queries against a shard of blocks. Both
have a fixed size, so the number of cells grows with the data, not their memory.
A first pass searches one shard per query; its k-th score then prunes the rest.

Ties go to the smaller ``vec_id``. Defined cases: vectors that are null, or hold
null or non-finite components, take no part; a missing last component counts as
zero; rows that repeat a ``vec_id`` are candidates of their own, but a query
meets no row of its own id; a ``vec_id`` has one list of neighbours however often
it is repeated, and if its vectors differ, the best score with any of them counts
for each candidate row; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored, table

BLOCK = 64
#: Vectors per shard and queries per batch.
SHARD = 8192
BATCH = 1024


def impacts(vectors: DataFrame, scale: int, *kept: str) -> DataFrame:
    """``vec_id``, ``impacts`` (whole numbers) and columns ``kept`` of vectors that can take part."""
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", _finite)
    return vectors.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("impacts"), *kept)


def _finite(x: Column) -> Column:
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def search_cell(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, rows) per query in one shard; ``floors`` are scores that must be reached. Missing ones are -inf."""
    by_id = np.argsort(ids, kind="stable")
    turns = np.empty_like(by_id)
    turns[by_id] = np.arange(len(ids))
    cuts = range(0, len(vectors), BLOCK)
    high = np.array([vectors[i : i + BLOCK].max(0) for i in cuts])
    low = np.array([vectors[i : i + BLOCK].min(0) for i in cuts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), len(ids))
    active = np.arange(len(queries))
    for turn in range(len(cuts)):
        block = order[active, turn]
        alive = bounds[active, block] >= np.maximum(scores[active, -1], floors[active])  # equal scores can win by id
        active, block = active[alive], block[alive]
        for b in np.unique(block):
            asks = active[block == b]
            there = turns[b * BLOCK : (b + 1) * BLOCK]
            new = queries[asks] @ vectors[b * BLOCK : (b + 1) * BLOCK].T
            new[query_ids[asks][:, None] == ids[b * BLOCK : (b + 1) * BLOCK]] = -np.inf
            both = np.concatenate((scores[asks], new), axis=1)
            who = np.concatenate((found[asks], np.broadcast_to(there, new.shape)), axis=1)
            best = np.lexsort((who, -both), axis=1)[:, :k]
            scores[asks], found[asks] = np.take_along_axis(both, best, 1), np.take_along_axis(who, best, 1)
    return scores, np.append(by_id, -1)[found]


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Best candidates per query within each cell (``shard``, ``batch``) that both sides name."""

    def cell(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "place": [], "score": []})
        held = held.sort_values("place")
        width = max(held["impacts"].map(len).max(), asked["impacts"].map(len).max(), 1)
        query_ids = asked["vec_id"].to_numpy()
        scores, found = search_cell(held["vec_id"].to_numpy(), _matrix(held["impacts"], width), query_ids, _matrix(asked["impacts"], width), asked["floor"].to_numpy(), k)
        rows, ranks = np.nonzero(scores > -np.inf)
        there = held.iloc[found[rows, ranks]]
        return pd.DataFrame({"query_id": query_ids[rows], "vec_id": there["vec_id"].to_numpy(), "place": there["place"].to_numpy(), "score": scores[rows, ranks].astype(np.int64)})

    key = ["shard", "batch"]
    return queries.groupBy(key).cogroup(vectors.groupBy(key)).applyInPandas(cell, "query_id long, vec_id long, place long, score long")


def _once(found: DataFrame) -> DataFrame:
    """Each candidate row once per ``query_id``, with its best score."""
    return found.groupBy("query_id", "vec_id", "place").agg(F.max("score").alias("score"))


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` of each query's ``k`` best other vectors."""
    usable = stored(impacts(vectors, scale), "impacts")
    n, n_queries = usable.count(), usable.where(is_query).count()
    batches = -(-n_queries // BATCH)
    # Alike vectors share their strongest dimensions; the id splits large groups of equal vectors.
    largest = F.array_max("impacts")
    order = [F.array_position("impacts", largest), F.array_position("impacts", F.array_min("impacts")), largest, F.col("vec_id")]
    placed = usable.repartitionByRange(1 + n // SHARD, *order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()).withColumn("shard", F.spark_partition_id()), "placed-vectors")
    last = placed.agg(F.max("shard")).first()[0] or 0
    distinct = placed.where(is_query).groupBy("vec_id", "impacts").agg(F.min("shard").alias("shard"))
    asked = distinct.withColumn("batch", F.pmod(F.xxhash64("vec_id", "impacts"), F.lit(max(1, batches))).cast("int"))
    every_batch = F.explode(F.sequence(F.lit(0), F.lit(max(0, batches - 1)))).alias("batch")
    # Aliases tell the two sides of the search apart, as both come from one table.
    held = placed.select(*[F.col(c).alias(c) for c in ("vec_id", "impacts", "place", "shard")], every_batch)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    first = stored(_search(asked.withColumn("floor", F.lit(float("-inf"))), held, k), "first-shards")
    kth = _once(first).groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    informed = asked.join(kth, asked.vec_id == kth.query_id, "left").withColumn("floor", F.coalesce(F.col("kth").cast("double"), F.lit(float("-inf"))))
    others = F.explode(F.array_except(F.sequence(F.lit(0), F.lit(last)), F.array("shard"))).alias("shard")
    rest = _search(informed.select("vec_id", "impacts", "floor", "batch", others), held, k)
    ranked = _once(first.unionByName(rest)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return top_k(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
