"""Properties that hold on any input: totals agree, identities hold, partitioning does not matter."""

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from walletscope.operators import cleaning as cl
from walletscope.operators import flows
from walletscope.operators import wallet as wal
from walletscope.plans.workspace import Workspace


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ws(spark, request):
    return Workspace(spark, data_dir(request.param))


def test_long_and_wide_pillar_totals_agree(ws):
    long_total = ws.spend.agg(F.sum("internal_spend_zar"), F.sum("transaction_count")).first()
    wide_total = ws.mix.agg(F.sum("total_spend"), F.sum("total_count")).first()
    assert wide_total[0] == pytest.approx(long_total[0], rel=1e-12)
    assert wide_total[1] == long_total[1]


def test_gap_plus_flow_is_wallet(ws):
    model = wal.wallet_model(ws.mix, ws.snapshot, ws.proxies)
    for r in model.collect():
        for p in (1, 2, 3):
            w, g, i = r[f"wallet_p{p}"], r[f"gap_p{p}"], r[f"internal_p{p}"]
            if w is not None:
                assert g + i == pytest.approx(w, abs=0.051)
        if r.total_wallet is not None:
            assert r.total_gap + r.total_internal == pytest.approx(r.total_wallet, abs=0.051)


def test_dedup_is_idempotent(ws):
    legs = ws.inputs.payment_legs
    once = cl.dedup_exact(legs)
    assert cl.dedup_exact(once).count() == once.count()
    assert cl.normalize_ledger(cl.normalize_ledger(legs)).count() == cl.normalize_ledger(legs).count()


def test_results_survive_repartitioning(ws):
    legs = ws.silver["payment_legs"]
    a = sorted(flows.gold_transactional(legs, ws.windows).collect())
    b = sorted(flows.gold_transactional(legs.repartition(13, "transaction_id"), ws.windows.coalesce(1)).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert (x.entity_name, x.year) == (y.entity_name, y.year)
        assert x.collections == pytest.approx(y.collections, rel=1e-12)
        assert x.supplier_payments == pytest.approx(y.supplier_payments, rel=1e-12)


def test_distributed_numbering_matches_sort(spark):
    import random

    from walletscope.operators.wallet import number_in_order

    rng = random.Random(5)
    rows = [(f"c{i:04d}", rng.choice([None, rng.randint(-50, 50) * 1.5]), f"e{rng.randint(0, 9)}") for i in range(500)]
    df = spark.createDataFrame(rows, "entity_id string, total_gap double, entity_name string")
    order = [F.col("total_gap").desc_nulls_last(), F.col("entity_name").asc(), F.col("entity_id").asc()]
    got = [(r.rank, r.entity_id) for r in number_in_order(df, order, partitions=7).orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[2], r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(want)]
