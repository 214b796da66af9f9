WITH ids AS (
  SELECT 'payment_legs' AS ledger, transaction_id AS id, count(*) AS n,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_legs d WHERE d.transaction_id = p.transaction_id)) AS nd
  FROM payment_legs p WHERE transaction_id IS NOT NULL GROUP BY transaction_id
  UNION ALL
  SELECT 'fx_payments', transaction_id, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM fx_payments d WHERE d.transaction_id = p.transaction_id))
  FROM fx_payments p WHERE transaction_id IS NOT NULL GROUP BY transaction_id
  UNION ALL
  SELECT 'trade_instruments', instrument_id, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_instruments d WHERE d.instrument_id = p.instrument_id))
  FROM trade_instruments p WHERE instrument_id IS NOT NULL GROUP BY instrument_id
), led AS (SELECT * FROM (VALUES ('payment_legs'), ('fx_payments'), ('trade_instruments')) t(ledger))
SELECT led.ledger,
  count(ids.id) FILTER (WHERE n > 1)::BIGINT AS reused_ids,
  coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_reused,
  (coalesce(sum(n), 0) - count(ids.id))::BIGINT AS surplus_rows,
  count(ids.id) FILTER (WHERE nd >= 2)::BIGINT AS reused_ids_distinct_rows
FROM led LEFT JOIN ids ON ids.ledger = led.ledger GROUP BY led.ledger
