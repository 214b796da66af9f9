SELECT 'payment_legs' AS ledger, (SELECT count(*) FROM payment_legs)::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_legs))::BIGINT AS distinct_rows,
  ((SELECT count(*) FROM payment_legs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_legs)))::BIGINT AS duplicate_rows
UNION ALL SELECT 'fx_payments', (SELECT count(*) FROM fx_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM fx_payments)),
  (SELECT count(*) FROM fx_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fx_payments))
UNION ALL SELECT 'trade_instruments', (SELECT count(*) FROM trade_instruments), (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_instruments)),
  (SELECT count(*) FROM trade_instruments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_instruments))
