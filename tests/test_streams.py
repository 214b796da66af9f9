"""Streams over ledger rows made up for the tests, against batch results over the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from walletscope.sources.schemas import SCHEMAS
from walletscope.streaming import arrivals, jobs, keyed_table
from walletscope.streaming.arrivals import take_new
from walletscope.streaming.sources import SPLIT_BYTES, ledger_stream, small_splits

DAY = dt.datetime(2026, 1, 10, 12)


def leg(n, loaded, amount=10.0, memo=None, currency="ZAR"):
    row = {f.name: None for f in SCHEMAS["payment_legs"]}
    row |= {"transaction_id": f"T{n}", "entity_id": "E1", "entity_name": "Acme", "date": dt.date(2026, 1, 5),
            "amount_zar": amount, "currency": currency, "loaded_at": loaded}
    if "memo" in row:
        row["memo"] = memo
    return row


# A repeat in a later file, a row without load time that repeats, one that differs only in memo, one that is late.
FILES = [
    [leg(1, DAY), leg(1, DAY), leg(2, None)],
    [leg(3, DAY + dt.timedelta(days=20), 5.0, currency="zar"), leg(2, None)],
    [leg(1, DAY), leg(1, DAY, memo="other"), leg(4, DAY - dt.timedelta(days=2), None)],
]


def land(spark, folder, files):
    for rows in files:
        spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMAS["payment_legs"]).coalesce(1).write.mode("append").parquet(folder)


def test_silver_takes_each_row_once_over_restarts(spark, tmp_path):
    landing, sink, progress = (str(tmp_path / x) for x in ("landing", "silver", "progress"))
    for rows in FILES:
        land(spark, landing, [rows])
        jobs.start_silver_legs(ledger_stream(spark, landing, "payment_legs", 1), sink, progress).awaitTermination()
    got = spark.read.parquet(sink)
    assert sorted(r.transaction_id for r in got.collect()) == ["T1", "T1", "T2", "T3", "T4"]
    assert "memo" not in got.columns and {r.currency for r in got.collect()} == {"ZAR"}


def test_a_repeated_batch_takes_the_same_rows(spark, tmp_path):
    path = str(tmp_path / "rows")
    frames = [spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMAS["payment_legs"]) for rows in FILES]
    assert [take_new(f, i, path).count() for i, f in enumerate(frames)] == [2, 1, 2]
    assert take_new(frames[1], 1, path).count() == 1 and take_new(frames[2], 2, path).count() == 2


def test_a_larger_batch_takes_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "ROWS_PER_TASK", 100)
    rows = [leg(n % 900, DAY) for n in range(1000)]
    batch = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMAS["payment_legs"])
    new = take_new(batch, 0, str(tmp_path / "rows"))
    sizes = [r["count"] for r in new.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 900 and max(sizes) < 200
    assert take_new(batch, 1, str(tmp_path / "rows")).count() == 0


def test_a_batch_of_many_files_is_read_in_small_splits(spark, tmp_path, monkeypatch):
    landing, parts, before = str(tmp_path / "landing"), [], spark.conf.get(SPLIT_BYTES)
    spark.range(4000).repartition(4).selectExpr("uuid() transaction_id", "timestamp'2026-01-10' loaded_at").write.parquet(landing)
    monkeypatch.setattr(jobs, "take_new", lambda batch, *rest: parts.append(batch.rdd.getNumPartitions()) or take_new(batch, *rest))
    with small_splits(spark, "20k"):
        jobs.start_silver_legs(ledger_stream(spark, landing, "payment_legs"), str(tmp_path / "silver"), str(tmp_path / "progress")).awaitTermination()
    assert parts[0] > 4 and spark.conf.get(SPLIT_BYTES) == before


def test_daily_flows_count_on_time_rows_only(spark, tmp_path):
    landing = {name: str(tmp_path / name) for name in ("payment_legs", "fx_payments", "trade_instruments")}
    for name, folder in landing.items():
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(folder)
    land(spark, landing["payment_legs"], FILES)
    streams = {name: ledger_stream(spark, folder, name, 1) for name, folder in landing.items()}
    result, late = str(tmp_path / "daily"), str(tmp_path / "late")
    for query in jobs.start_daily_pillar_flows(streams, result, late, str(tmp_path / "progress")):
        query.awaitTermination()
    got = [(r.entity_id, r.pillar_key, r.date, r.flow, r.rows) for r in jobs.daily_pillar_flows(spark, result).collect()]
    assert got == [("E1", "transactional_banking", dt.date(2026, 1, 5), 20.0, 3)]
    diverted = {r.transaction_id for r in spark.read.parquet(f"{late}/payment_legs").collect()}
    assert diverted == {"T2", "T3"}  # without a load time, no row is known to be on time


@pytest.mark.parametrize("fold_every", [1, 2, 50])
def test_folded_totals_change_no_sum(spark, tmp_path, monkeypatch, fold_every):
    monkeypatch.setattr(keyed_table, "FOLD_EVERY", fold_every)
    path = str(tmp_path / "sums")
    for batch in (0, 1, 2, 2, 3, 3):  # two batches are repeated, as after a failure
        sums = spark.createDataFrame([("a", batch + 1), (None, 1)], "key string, n long")
        keyed_table.add_batch(sums, batch, path, ["key"])
    assert {r.key: r.n for r in keyed_table.current(spark, path, ["key"]).collect()} == {"a": 10, None: 4}
