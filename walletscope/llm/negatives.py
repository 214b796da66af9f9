"""Mining hard negatives for retrieval training with a cover tree.

For an anchor row, its *positives* are the rows of its own label that score highest with
it, and the hard negatives of a positive are the highest rows of other labels that score a
bit less than the positive, or as much. Scores are inner products of whole numbers:
component ``x`` counts as ``floor(scale * x)``.

An extra component gives all candidates the same norm, so they lie on a sphere and
an inner product depends on an angle alone. A cover tree on the sphere has in each
level centres that lie apart, and a covering radius within which each keeps its rows.
The angle to a centre and the radius bound the scores of all rows below it from both
sides. A search drops nodes that lie outside its window of scores, visits leaves
best first, checks rows exactly, and stops when no leaf can beat what it has.

The top of the tree is a fixed number of nodes, with centres from a sample of
``SAMPLE`` rows; every row belongs to the nearest centre. Rows of a node make
trees of about ``TREE_ROWS``, so a large group of alike rows becomes several trees. A query is sent
only to trees whose node can hold something for it, first to the most promising
one, whose results then rule out others.

Defined cases: rows without ``vec_id`` or ``label``, or whose vector is null or holds null or
non-finite components, take no part; a missing last component counts as zero; rows that
repeat a ``vec_id`` are candidates of their own, but never for an anchor of that id; an
anchor that is repeated counts once, by its smallest label and vector; ties go to
the smaller ``vec_id``; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .topk import impacts

SAMPLE = 4096
TOP_NODES = 64
TREE_ROWS = 8192
QUERY_ROWS = 4096
FANOUT = 16
LEAF_ROWS = 64
QUERY = "anchor_id long, nth int, label long, impacts array<bigint>, low double, high double, floor double"


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def on_sphere(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Unit vectors of ``vectors`` after a further component has given each the length ``norm``."""
    rest = np.sqrt(np.maximum(norm**2 - (vectors**2).sum(1), 0))
    return np.column_stack((vectors, rest)) / (norm or 1)


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def spread_centres(points: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` rows of ``points``, each the farthest from those before it."""
    chosen, away = [0], angles(points, points[:1])[:, 0]
    while len(chosen) < most and away.max() > 1e-6:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, angles(points, points[chosen[-1:]])[:, 0])
    return np.array(chosen)


@dataclass
class Level:
    """Nodes of one level: each one's parent, its rows ``start`` to ``end``, centre and covering radius."""

    parent: np.ndarray
    start: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    radius: np.ndarray


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, list[Level]]:
    """An order of ``points`` and the levels over it, from the root to leaves of few rows."""
    order = np.arange(len(points))
    level = Level(np.zeros(1, int), np.zeros(1, int), np.array([len(points)]), points[:1], np.array([angles(points, points[:1]).max()]))
    levels = [level]
    while True:
        nodes, split = [], False
        for i, (a, b) in enumerate(zip(level.start, level.end)):
            own = points[order[a:b]]
            centres = spread_centres(own, FANOUT) if b - a > LEAF_ROWS else [0]
            if len(centres) == 1:  # small, or all rows alike
                nodes.append((i, a, b, level.centre[i], level.radius[i]))
                continue
            split, away = True, angles(own, own[centres])
            nearest = away.argmin(1)
            turn = np.argsort(nearest, kind="stable")
            order[a:b] = order[a:b][turn]
            ends = np.cumsum(np.bincount(nearest, minlength=len(centres)))
            for c, (s, e) in enumerate(zip([0, *ends], ends)):
                if e > s:
                    nodes.append((i, a + s, a + e, own[centres[c]], away[nearest == c, c].max()))
        if not split:
            return order, levels
        level = Level(*(np.array(x) for x in zip(*nodes)))
        levels.append(level)


def score_bounds(queries: np.ndarray, norm: float, centre: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of each query with rows within ``radius`` of each centre."""
    length = np.linalg.norm(queries, axis=1)
    unit = np.column_stack((queries / np.where(length > 0, length, 1)[:, None], np.zeros(len(queries))))
    away, reach = angles(unit, centre), length[:, None] * norm
    slack = 1e-6 * reach  # for rounding
    return reach * np.cos(np.minimum(away + radius, np.pi)) - slack, reach * np.cos(np.maximum(away - radius, 0)) + slack


def search_tree(held: pd.DataFrame, asked: pd.DataFrame, norm: float, same_label: bool, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one tree for each query, within its window and at least its floor."""
    width = max(held["impacts"].map(len).max(), asked["impacts"].map(len).max(), 1)
    vectors, queries = _matrix(held["impacts"], width), _matrix(asked["impacts"], width)
    order, levels = cover_tree(on_sphere(vectors, norm))
    vectors, ids, labels = vectors[order], held["vec_id"].to_numpy()[order], held["label"].to_numpy()[order]
    own, own_label = asked["anchor_id"].to_numpy(), asked["label"].to_numpy()
    high, least = asked["high"].to_numpy(), np.maximum(asked["low"], asked["floor"]).to_numpy()
    alive = np.ones((len(asked), 1), bool)
    for level in levels:
        lowest, highest = score_bounds(queries, norm, level.centre, level.radius)
        alive = alive[:, level.parent] & (highest >= least[:, None]) & (lowest <= high[:, None])
    bound = np.where(alive, np.minimum(highest, high[:, None]), -np.inf)
    turns = np.argsort(-bound, axis=1, kind="stable")
    scores, found = np.full((len(asked), k), -np.inf), np.full((len(asked), k), np.iinfo(np.int64).max)
    active = np.arange(len(asked))
    for turn in range(bound.shape[1]):
        leaf = turns[active, turn]
        open_ = (bound[active, leaf] >= scores[active, -1]) & (bound[active, leaf] > -np.inf)  # equal scores can win by id
        active, leaf = active[open_], leaf[open_]
        if not len(active):
            break
        for node in np.unique(leaf):
            asks, rows = active[leaf == node], slice(levels[-1].start[node], levels[-1].end[node])
            new = queries[asks] @ vectors[rows].T
            fits = (new >= least[asks, None]) & (new <= high[asks, None]) & (ids[rows] != own[asks, None])
            fits &= (labels[rows] == own_label[asks, None]) == same_label
            new[~fits] = -np.inf
            both = np.concatenate((scores[asks], new), axis=1)
            who = np.concatenate((found[asks], np.broadcast_to(ids[rows], new.shape)), axis=1)
            best = np.lexsort((who, -both), axis=1)[:, :k]
            scores[asks], found[asks] = np.take_along_axis(both, best, 1), np.take_along_axis(who, best, 1)
    query, rank = np.nonzero(scores > -np.inf)
    return pd.DataFrame({
        "anchor_id": own[query], "nth": asked["nth"].to_numpy()[query],
        "vec_id": found[query, rank], "score": scores[query, rank].astype(np.int64),
    })


class Forest:
    """Candidates dealt to trees below a fixed number of top nodes."""

    def __init__(self, rows: DataFrame):
        norm = F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
        self.norm, self.width = rows.agg(F.coalesce(F.max(norm), F.lit(0.0)), F.coalesce(F.max(F.size("impacts")), F.lit(0))).first()
        sample = rows.orderBy(F.xxhash64("vec_id", "impacts")).limit(SAMPLE).toPandas()
        points = on_sphere(_matrix(sample["impacts"], self.width), self.norm)
        self.centre = points[spread_centres(points, TOP_NODES)] if len(points) else np.zeros((1, self.width + 1))
        width, top, length = self.width, self.centre, self.norm

        def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                away = angles(on_sphere(_matrix(batch["impacts"], width), length), top)
                yield batch.assign(node=away.argmin(1).astype(np.int32), away=away.min(1))

        placed = stored(rows.mapInPandas(nearest, "vec_id long, label long, impacts array<bigint>, node int, away double"), "placed-candidates")
        nodes = placed.groupBy("node").agg(F.count("*").alias("n"), F.max("away").alias("radius")).toPandas()  # a row per top node
        self.radius, self.trees = np.zeros(len(top)), np.zeros(len(top), int)
        self.radius[nodes["node"]], self.trees[nodes["node"]] = nodes["radius"], -(-nodes["n"] // TREE_ROWS)
        self.first_tree = np.cumsum(self.trees) - self.trees
        first, trees = (F.array(*map(F.lit, x.tolist()))[F.col("node")] for x in (self.first_tree, np.maximum(self.trees, 1)))
        self.rows = placed.withColumn("tree", (first + F.pmod(F.xxhash64("vec_id", "impacts"), trees)).cast("int")).drop("node", "away")

    def _sent(self, queries: DataFrame, to_best: bool) -> DataFrame:
        """Queries with the ``tree`` they go to: the most promising one, or all others that can hold something."""
        norm, width, centre, radius, trees, first_tree = self.norm, self.width, self.centre, self.radius, self.trees, self.first_tree

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                low, high = score_bounds(_matrix(batch["impacts"], width), norm, centre, radius)
                top = batch["high"].to_numpy()[:, None]
                fits = (high >= batch["low"].to_numpy()[:, None]) & (low <= top) & (trees > 0)
                best = np.where(fits, np.minimum(high, top), -np.inf).argmax(1)
                best_tree = first_tree[best] + batch["anchor_id"].to_numpy() % np.maximum(trees[best], 1)
                if to_best:
                    yield batch.assign(tree=best_tree.astype(np.int32))[fits.any(1)]
                    continue
                row, node = np.nonzero(fits & (high >= batch["floor"].to_numpy()[:, None]))
                row, node = np.repeat(row, trees[node]), np.repeat(node, trees[node])
                nth = np.arange(len(row)) - np.searchsorted(row * len(trees) + node, row * len(trees) + node)
                out = batch.iloc[row].assign(tree=(first_tree[node] + nth).astype(np.int32))
                yield out[out["tree"].to_numpy() != best_tree[row]]

        return queries.mapInPandas(send, f"{QUERY}, tree int")

    def _searched(self, sent: DataFrame, batches: int, same_label: bool, k: int) -> DataFrame:
        norm = self.norm

        def cell(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            if not len(asked) or not len(held):
                return pd.DataFrame({"anchor_id": [], "nth": [], "vec_id": [], "score": []})
            return search_tree(held, asked, norm, same_label, k)

        sent = stored(sent.withColumn("batch", F.pmod(F.xxhash64("anchor_id", "nth"), F.lit(batches)).cast("int")), "sent-queries")
        key = ["tree", "batch"]
        # Aliases tell the two sides apart, as both come from one table.
        held = self.rows.join(sent.select(*[F.col(c).alias(c) for c in key]).distinct(), "tree")
        return sent.groupBy(key).cogroup(held.groupBy(key)).applyInPandas(cell, "anchor_id long, nth int, vec_id long, score long")

    def best(self, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        """``anchor_id``, ``nth``, ``rank``, ``vec_id``, ``score`` of the ``k`` best rows within each query's window.

        ``queries`` has the columns of ``QUERY`` but ``floor``, and no repeated (``anchor_id``, ``nth``).
        """
        batches = 1 + queries.count() // QUERY_ROWS
        key, columns = ["anchor_id", "nth"], [c.split()[0] for c in QUERY.split(", ")]
        blind = queries.withColumn("floor", F.lit(float("-inf"))).select(*columns)
        first = stored(self._searched(self._sent(blind, True), batches, same_label, k), "first-trees")
        kth = first.groupBy(key).agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("kth"))
        informed = queries.join(kth, key, "left").withColumn("floor", F.coalesce("kth", F.lit(float("-inf")))).select(*columns)
        found = first.unionByName(self._searched(self._sent(informed, False), batches, same_label, k))
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")))
        return ranked.where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive: rows of other labels with ``percent`` to 100 % of the positive's score.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. ``positive_rank`` tells repeated positives apart.
    """
    labelled = vectors.where("label IS NOT NULL").select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    rows = stored(impacts(labelled, scale, "label").select("vec_id", "label", "impacts"), "candidates")
    forest = Forest(rows)
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "impacts")).alias("row")).select(F.col("vec_id").alias("anchor_id"), "row.*")
    whole = [F.lit(float(x)).alias(name) for x, name in (("-inf", "low"), ("inf", "high"))]
    own = stored(forest.best(anchors.select("*", F.lit(0).alias("nth"), *whole), True, positives), "positives")
    own = own.select("anchor_id", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    window = [F.ceil(F.col("positive_score") * percent / 100).cast("double").alias("low"), F.col("positive_score").cast("double").alias("high")]
    asked = own.join(anchors, "anchor_id").select("anchor_id", "nth", "label", "impacts", *window)
    found = forest.best(asked, False, negatives).select("anchor_id", "nth", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(own, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", F.col("nth").alias("positive_rank"))
