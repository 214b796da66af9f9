WITH r AS (
  SELECT 'payment_legs' AS ledger, date, CAST(loaded_at AS TIMESTAMP) AS loaded_at FROM payment_legs
  UNION ALL SELECT 'fx_payments', date, CAST(loaded_at AS TIMESTAMP) FROM fx_payments
  UNION ALL SELECT 'trade_instruments', date, CAST(loaded_at AS TIMESTAMP) FROM trade_instruments
)
SELECT ledger, CAST(date_trunc('month', loaded_at) AS DATE) AS arrival_month, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE loaded_at >= CAST(date + 8 AS TIMESTAMP))::BIGINT AS late_rows,
  CAST(max(CAST(loaded_at AS DATE) - date) FILTER (WHERE loaded_at >= CAST(date + 8 AS TIMESTAMP)) AS INTEGER) AS max_lag_days
FROM r GROUP BY ALL
