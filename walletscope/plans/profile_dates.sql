SELECT 'payment_legs' AS ledger, count(*)::BIGINT AS rows, min(date) AS min_date, max(date) AS max_date,
  count(*) FILTER (WHERE date < DATE '2023-07-01' OR date > DATE '2026-06-30')::BIGINT AS outside_window FROM payment_legs
UNION ALL SELECT 'fx_payments', count(*), min(date), max(date),
  count(*) FILTER (WHERE date < DATE '2023-07-01' OR date > DATE '2026-06-30') FROM fx_payments
UNION ALL SELECT 'trade_instruments', count(*), min(date), max(date),
  count(*) FILTER (WHERE date < DATE '2023-07-01' OR date > DATE '2026-06-30') FROM trade_instruments
