"""Declared schemas of the input tables.

Inputs are read with these schemas rather than inferred, so a changed or
missing column fails on entry instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, DT, TS = (
    T.StringType(),
    T.DoubleType(),
    T.IntegerType(),
    T.LongType(),
    T.DateType(),
    T.TimestampType(),
)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


PAYMENT_LEGS = _schema(
    ("transaction_id", S), ("entity_id", S), ("entity_name", S), ("sector", S), ("date", DT),
    ("leg_type", S), ("direction", S), ("amount_zar", D), ("currency", S), ("channel", S),
    ("beneficiary_name", S), ("reference", S), ("memo", S), ("loaded_at", TS),
)

FX_PAYMENTS = _schema(
    ("transaction_id", S), ("entity_id", S), ("entity_name", S), ("sector", S), ("date", DT),
    ("direction", S), ("currency_pair", S), ("value_zar", D), ("counterparty_country", S),
    ("corridor_type", S), ("beneficiary_name", S), ("reference", S), ("memo", S), ("loaded_at", TS),
)

TRADE_INSTRUMENTS = _schema(
    ("instrument_id", S), ("entity_id", S), ("entity_name", S), ("sector", S), ("date", DT),
    ("instrument_type", S), ("direction", S), ("tenor_days", I), ("value_zar", D),
    ("counterparty_country", S), ("commodity_or_contract_type", S), ("status", S),
    ("beneficiary_name", S), ("reference", S), ("memo", S), ("loaded_at", TS),
)

STATEMENT_FIGURES = _schema(
    ("canonical", S), ("fiscal_year", I), ("source_file", S), ("currency", S),
    ("revenue", D), ("cost_of_sales", D), ("operating_expenses", D), ("trade_receivables", D),
    ("trade_payables", D), ("inventory", D), ("fx_gains_losses", D), ("foreign_revenue_pct", D),
    ("fiscal_year_end", S), ("page_ref", S), ("notes", S),
)

FX_RATES = _schema(("currency", S), ("rate_to_zar", D), ("rate_date", DT), ("source", S))

FISCAL_CALENDAR = _schema(("entity_name", S), ("fiscal_year", I), ("fiscal_year_end", S))

ENTITY_ALIASES = _schema(("alias", S), ("canonical", S), ("display_name", S))

REPORT_FILES = _schema(
    ("doc_id", L), ("folder", S), ("target_year", I), ("file_name", S), ("size_bytes", L),
)

REPORT_PAGES = _schema(("doc_id", L), ("page_no", I), ("text", S))

BRIEFING_NOTES = _schema(("doc_id", L), ("written_at", TS), ("kind", S), ("text", S))

ANALYST_QUESTIONS = _schema(("question_id", L), ("asked_at", TS), ("asked_by", S), ("text", S))

VALIDATION_RUNS = _schema(
    ("run_id", L), ("run_at", TS), ("target", S), ("alpha", D), ("l1_ratio", D), ("r2", D), ("mse", D), ("chosen", T.BooleanType()),
)

SCHEMAS = {
    "payment_legs": PAYMENT_LEGS,
    "fx_payments": FX_PAYMENTS,
    "trade_instruments": TRADE_INSTRUMENTS,
    "statement_figures": STATEMENT_FIGURES,
    "fx_rates": FX_RATES,
    "fiscal_calendar": FISCAL_CALENDAR,
    "entity_aliases": ENTITY_ALIASES,
    "report_files": REPORT_FILES,
    "report_pages": REPORT_PAGES,
    "briefing_notes": BRIEFING_NOTES,
    "analyst_questions": ANALYST_QUESTIONS,
    "validation_runs": VALIDATION_RUNS,
}

# Fields a ledger row cannot do without; rows missing one are quarantined on ingest.
REQUIRED_LEDGER_FIELDS = {
    "payment_legs": ("transaction_id", "entity_id", "entity_name", "date", "amount_zar"),
    "fx_payments": ("transaction_id", "entity_id", "entity_name", "date", "value_zar"),
    "trade_instruments": ("instrument_id", "entity_id", "entity_name", "date", "value_zar"),
}
