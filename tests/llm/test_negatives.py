"""Hard negatives against scoring all pairs. All vectors are made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from walletscope.llm import negatives


def brute(rows, every):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = []
    for q in sorted({i for i, _, _ in whole if i % every == 0}):
        label, mine = min((label, v) for i, v, label in whole if i == q)
        scores = sorted((-sum(a * b for a, b in zip(mine, v)), i, lab == label) for i, v, lab in whole if i != q)
        for n, (p, i, _) in enumerate([s for s in scores if s[2]][:5], 1):
            fits = [(s, j) for s, j, same in scores if not same and -80 * p <= -100 * s <= -100 * p][:5]
            out += [(q, i, r, j, -p, -s, n) for r, (s, j) in enumerate(fits, 1)]
    return sorted(out)


def test_negatives_match_all_pairs(spark, monkeypatch):
    for name, size in (("TREE_ROWS", 150), ("QUERY_ROWS", 40), ("TOP_NODES", 5), ("LEAF_ROWS", 8), ("FANOUT", 4), ("SAMPLE", 200)):
        monkeypatch.setattr(negatives, name, size)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 7))
    rows = [(i, [float(x) for x in centres[i % 6] + draw.normal(size=7) * (i % 3) / 4], int(draw.integers(4))) for i in range(600)]
    rows += [(600 + i, rows[20][1], i % 2) for i in range(90)]  # many equal rows of two labels
    rows += [rows[20], rows[41], (40, rows[41][1], 3), (701, [0.0] * 7, 1), (720, [0.0] * 7, 1), (702, [9.0], 2)]
    odd = [(740, None, 1), (760, [1.0, None], 1), (780, [math.inf] * 7, 1), (None, [1.0] * 7, 1), (800, [1.0] * 7, None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("impacts", F.lit("clash"))
    got = sorted(tuple(r) for r in negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect())
    assert got == brute(rows, 20) and len(got) > 300


def test_nodes_cover_their_rows_and_bound_their_scores():
    draw = np.random.default_rng(1)
    vectors, queries = draw.normal(size=(900, 5)) * 50, draw.normal(size=(30, 5))
    norm = float(np.linalg.norm(vectors, axis=1).max())
    points = negatives.on_sphere(vectors, norm)
    order, levels = negatives.cover_tree(points)
    assert sorted(order) == list(range(900)) and len(levels) > 2
    for level in levels:
        low, high = negatives.score_bounds(queries, norm, level.centre, level.radius)
        for i, (a, b) in enumerate(zip(level.start, level.end)):
            scores = queries @ vectors[order[a:b]].T
            assert (scores >= low[:, i, None]).all() and (scores <= high[:, i, None]).all()


def test_an_empty_table_has_no_negatives(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0).count() == 0
