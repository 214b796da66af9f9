"""Business parameters shared by the jobs.

Every date, threshold and code list the analytics rely on lives here so a
caller can pass a different value instead of editing operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
import datetime as dt

BASE_CURRENCY = "ZAR"

# Full ledger history covered by the data set.
DATA_START = dt.date(2023, 7, 1)
DATA_END = dt.date(2026, 6, 30)

# Trailing twelve months used by the snapshot pillar spend.
TRAILING_START = dt.date(2025, 7, 1)
TRAILING_END = dt.date(2026, 6, 30)

# Fiscal year from which statement data counts as current.
VINTAGE_CURRENT_FROM = 2025

# Fiscal year whose disclosed foreign-revenue percentage feeds pillar 3.
FOREIGN_PCT_YEAR = 2025

# Documented code lists of the ledgers.
LEG_TYPES = ("collections", "supplier_payments", "intercompany_sweeps", "tax", "payroll")
CHANNELS = ("EFT", "SWIFT", "Internal Transfer", "RTC", "Debit Order")
PAYMENT_DIRECTIONS = ("inbound", "outbound")
TRADE_DIRECTIONS = ("export", "import")
CORRIDOR_TYPES = ("intercompany", "trade", "other")
INSTRUMENT_TYPES = ("letters_of_credit", "export_collections", "guarantees")
TRADE_STATUSES = ("issued", "settled", "active", "expired")
MAX_TENOR_DAYS = 3650


@dataclass(frozen=True)
class Pillar:
    """A product line: its key, display label, number and source ledger."""

    key: str
    label: str
    number: int
    short: str
    ledger: str
    amount_col: str


PILLARS = (
    Pillar("transactional_banking", "Transactional Banking", 1, "tb", "payment_legs", "amount_zar"),
    Pillar("trade_working_capital", "Trade & Working Capital", 2, "twc", "trade_instruments", "value_zar"),
    Pillar("foreign_cross_border", "Foreign / Cross-Border", 3, "fcb", "fx_payments", "value_zar"),
)


@dataclass(frozen=True)
class LedgerSpec:
    """Name, record-id column and money column of a raw ledger."""

    name: str
    id_col: str
    amount_col: str


LEDGERS = (
    LedgerSpec("payment_legs", "transaction_id", "amount_zar"),
    LedgerSpec("fx_payments", "transaction_id", "value_zar"),
    LedgerSpec("trade_instruments", "instrument_id", "value_zar"),
)
LEDGER_BY_NAME = {spec.name: spec for spec in LEDGERS}

# Money fields carried by extracted statement figures (millions of reporting currency).
MONEY_FIELDS = (
    "revenue",
    "cost_of_sales",
    "operating_expenses",
    "trade_receivables",
    "trade_payables",
    "inventory",
    "fx_gains_losses",
)


@dataclass(frozen=True)
class ModelGrid:
    """Elastic-net hyperparameter grid searched by leave-one-client-out validation."""

    alphas: tuple = (1e-5, 1e-4, 1e-3, 0.01, 0.1)
    l1_ratios: tuple = (0.1, 0.25, 0.5, 0.75, 0.9)


@dataclass(frozen=True)
class Params:
    """Run parameters of the whole engine."""

    data_start: dt.date = DATA_START
    data_end: dt.date = DATA_END
    trailing_start: dt.date = TRAILING_START
    trailing_end: dt.date = TRAILING_END
    base_currency: str = BASE_CURRENCY
    vintage_current_from: int = VINTAGE_CURRENT_FROM
    foreign_pct_year: int = FOREIGN_PCT_YEAR
    grid: ModelGrid = field(default_factory=ModelGrid)


DEFAULT_PARAMS = Params()
