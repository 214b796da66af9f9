"""Shared test helpers: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "payment_legs", "fx_payments", "trade_instruments", "statement_figures", "fx_rates",
    "fiscal_calendar", "entity_aliases", "report_files", "report_pages", "briefing_notes",
    "analyst_questions",
)


def data_dir(name: str) -> str:
    """Folder of data set ``name`` (``sf0.01``, ``odd``, ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_cols, duck_rows_, rel=1e-9, abs_=1e-6, ignore=()):
    """Compare two results as multisets of rows (column order by name)."""
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    keep = [i for i, c in enumerate(spark_cols) if c not in ignore]
    a = sorted((tuple(_norm(r[i]) for i in keep) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(r[i]) for i in keep) for r in duck_rows_), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs reference {bad[0][1]}"
