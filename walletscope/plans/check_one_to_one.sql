WITH p AS (
  SELECT DISTINCT 'payment_legs' AS ledger, entity_id, entity_name FROM payment_legs WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'fx_payments', entity_id, entity_name FROM fx_payments WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'trade_instruments', entity_id, entity_name FROM trade_instruments WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL
), led AS (SELECT * FROM (VALUES ('payment_legs'), ('fx_payments'), ('trade_instruments')) t(ledger)),
a AS (SELECT ledger, count(*) FILTER (WHERE k > 1) AS x FROM (SELECT ledger, entity_id, count(*) AS k FROM p GROUP BY ALL) GROUP BY ledger),
b AS (SELECT ledger, count(*) FILTER (WHERE k > 1) AS y FROM (SELECT ledger, entity_name, count(*) AS k FROM p GROUP BY ALL) GROUP BY ledger)
SELECT led.ledger, coalesce(x, 0)::BIGINT AS ids_with_many_names, coalesce(y, 0)::BIGINT AS names_with_many_ids,
       coalesce(x, 0) = 0 AND coalesce(y, 0) = 0 AS one_to_one
FROM led LEFT JOIN a USING (ledger) LEFT JOIN b USING (ledger)
