WITH p AS (
  SELECT DISTINCT 'payment_legs' AS ledger, entity_id, entity_name, sector FROM payment_legs WHERE entity_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'fx_payments', entity_id, entity_name, sector FROM fx_payments WHERE entity_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'trade_instruments', entity_id, entity_name, sector FROM trade_instruments WHERE entity_id IS NOT NULL
), s AS (
  SELECT entity_id, ledger, list_sort(list(coalesce(entity_name, '<null>') || '|' || coalesce(sector, '<null>'))) AS pairs FROM p GROUP BY entity_id, ledger
), i AS (
  SELECT entity_id, list(ledger) AS present, count(DISTINCT pairs) AS variants FROM s GROUP BY entity_id
)
SELECT entity_id,
  list_sort(list_filter(['payment_legs', 'fx_payments', 'trade_instruments'], lambda x: NOT list_contains(present, x))) AS missing_from,
  CASE WHEN len(list_filter(['payment_legs', 'fx_payments', 'trade_instruments'], lambda x: NOT list_contains(present, x))) > 0 THEN 'missing'
       WHEN variants > 1 THEN 'mismatch' ELSE 'consistent' END AS status
FROM i
