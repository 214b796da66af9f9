"""Top-k search and archive audits against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from walletscope.llm import fixity, topk


def test_top_k_matches_all_pairs(spark):
    draw = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(draw.normal(size=(300, 8)))]
    rows += [(300 + i, rows[7][1]) for i in range(20)]  # ties
    odd = [(900, None), (950, [1.0, None]), (1000, [math.nan] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(vectors, F.col("vec_id") % 50 == 0, 5).collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    wanted = {}
    for q in range(0, 320, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)
        wanted |= {(q, n): (i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
    assert got == wanted


def test_repeated_rows_lose_no_neighbours(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD", 60)
    draw = np.random.default_rng(6)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(draw.normal(size=(300, 8)))]
    rows += [rows[50]] * 2 + [rows[100], rows[7], rows[8]]  # repeated as they are
    rows += [(100, rows[9][1]), (150, rows[10][1]), (11, rows[12][1])]  # one id, different vectors
    got = [tuple(r) for r in topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5).collect()]
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    wanted = []
    for q in range(0, 300, 50):
        asked = [v for i, v in whole if i == q]
        scores = sorted((-max(sum(a * b for a, b in zip(mine, v)) for mine in asked), i) for i, v in whole if i != q)
        wanted += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(got) == wanted


def test_search_of_an_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_k(vectors, F.col("vec_id") % 50 == 0, 5).count() == 0


def test_damaged_and_missing_records_are_located(spark):
    schema = "file string, offset long, record binary"
    rows = [(f"f{n % 3}", n * 5000, bytearray(str(n).encode())) for n in range(900)] + [("f0", 0, None), (None, 1, None)]
    other = [r for r in rows if r[1] != 10_000]  # one record is lost and one changed, on purpose
    other = [(f, o, bytearray(b"changed")) if o == 2_000_000 else (f, o, r) for f, o, r in other]
    found = fixity.damaged_records(spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)).collect()
    assert {(r.offset, r.replica_hash is None) for r in found} == {(10_000, True), (2_000_000, False)}
    assert fixity.damaged_records(spark.createDataFrame(rows, schema), spark.createDataFrame(rows[::-1], schema)).count() == 0
