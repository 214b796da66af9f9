"""Structured Streaming jobs over arriving ledger rows.

Exact repeats count once across the whole stream, in any arrival order. The rows
taken so far lie in a table beside each query's progress (see ``arrivals``), so
no job keeps rows or sums in operator state: memory depends on the batch, not on
the stream's age. A stopped query resumes where it left off; a batch that is
repeated after a failure replaces what it wrote before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import PILLARS, TRAILING_END, TRAILING_START, Pillar
from . import keyed_table
from .arrivals import exists, take_new


def _start(stream: DataFrame, use: Callable[[DataFrame, int], None], checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    """Start a query that hands every batch's new rows and number to ``use``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        # Streams turn this off in their own session for the sake of operator state, which these have none of.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        use(take_new(batch, batch_id, f"{checkpoint_dir}/rows"), batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint_dir}/progress")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_silver_legs(stream: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Land payment legs in silver: exact repeats and ``memo`` dropped, currency in upper case.

    Each batch appends its own partition (``batch_id``) to the Parquet table in ``sink_dir``.
    """

    def land(new: DataFrame, batch_id: int) -> None:
        silver = new.drop("memo").withColumn("currency", F.upper("currency"))
        silver.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    return _start(stream, land, checkpoint_dir, trigger)


def on_time(grace_days: int = 7):
    """A row is on time when loaded before midnight starting day ``grace_days + 1`` after its date."""
    return F.col("loaded_at") < F.to_timestamp(F.date_add(F.col("date"), grace_days + 1))


def _pillar_tables(spark: SparkSession, result_dir: str, keys: list[str]) -> DataFrame:
    """The keyed tables of all pillars that have had rows, as one."""
    parts = [keyed_table.current(spark, f"{result_dir}/{p.key}", keys) for p in PILLARS if exists(spark, f"{result_dir}/{p.key}")]
    if not parts:
        raise FileNotFoundError(f"no batch has been written under {result_dir}")
    return reduce(DataFrame.unionByName, parts)


DAILY_KEYS = ["entity_id", "pillar_key", "date"]


def start_daily_pillar_flows(streams: dict[str, DataFrame], result_dir: str, late_dir: str, checkpoint_dir: str,
                             trigger: dict | None = None, grace_days: int = 7) -> list[StreamingQuery]:
    """Daily flow per client, pillar and transaction date from on-time rows; late rows diverted.

    One query per ledger. Late rows are stored unchanged in a table per ledger
    under ``late_dir`` and never touch a day. Read the result with ``daily_pillar_flows``.
    """

    def start(pillar: Pillar) -> StreamingQuery:
        def use(new: DataFrame, batch_id: int) -> None:
            ok = F.coalesce(on_time(grace_days), F.lit(False))
            keys = ["entity_id", F.lit(pillar.key).alias("pillar_key"), "date"]
            flows = new.where(ok).groupBy(*keys).agg(F.sum(pillar.amount_col).alias("flow"), F.count("*").alias("rows"))
            keyed_table.add_batch(flows, batch_id, f"{result_dir}/{pillar.key}", DAILY_KEYS)
            new.where(~ok).write.mode("overwrite").parquet(f"{late_dir}/{pillar.ledger}/batch_id={batch_id}")

        return _start(streams[pillar.ledger], use, f"{checkpoint_dir}/{pillar.ledger}", trigger)

    return [start(p) for p in PILLARS]


def daily_pillar_flows(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current daily flows written by ``start_daily_pillar_flows``."""
    return _pillar_tables(spark, result_dir, DAILY_KEYS)


SNAPSHOT_KEYS = ["entity_id", "entity_name", "sector", "pillar_key", "pillar"]


def start_pillar_spend_snapshot(streams: dict[str, DataFrame], result_dir: str, checkpoint_dir: str,
                                start: dt.date = TRAILING_START, end: dt.date = TRAILING_END,
                                trigger: dict | None = None) -> list[StreamingQuery]:
    """Trailing-window pillar spend kept current as rows arrive; late rows still count.

    One query per ledger. Read the result with ``pillar_spend_snapshot``.
    """

    def begin(pillar: Pillar) -> StreamingQuery:
        def use(new: DataFrame, batch_id: int) -> None:
            keys = ["entity_id", "entity_name", "sector", F.lit(pillar.key).alias("pillar_key"), F.lit(pillar.label).alias("pillar")]
            spend = new.where(F.col("date").between(F.lit(start), F.lit(end))).groupBy(*keys).agg(
                F.sum(pillar.amount_col).alias("internal_spend_zar"), F.count("*").alias("transaction_count"))
            keyed_table.add_batch(spend, batch_id, f"{result_dir}/{pillar.key}", SNAPSHOT_KEYS)

        stream = streams[pillar.ledger]
        if "currency" in stream.columns:  # rows that differ only in its case are repeats
            stream = stream.withColumn("currency", F.upper("currency"))
        return _start(stream, use, f"{checkpoint_dir}/{pillar.ledger}", trigger)

    return [begin(p) for p in PILLARS]


def pillar_spend_snapshot(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current spend written by ``start_pillar_spend_snapshot``."""
    return _pillar_tables(spark, result_dir, SNAPSHOT_KEYS)
