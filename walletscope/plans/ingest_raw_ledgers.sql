SELECT 'payment_legs' AS ledger, count(*)::BIGINT AS rows_read,
  count(*) FILTER (WHERE transaction_id IS NULL OR transaction_id = '' OR entity_id IS NULL OR entity_id = ''
    OR entity_name IS NULL OR entity_name = '' OR date IS NULL OR amount_zar IS NULL)::BIGINT AS rows_rejected,
  count(*) FILTER (WHERE NOT (transaction_id IS NULL OR transaction_id = '' OR entity_id IS NULL OR entity_id = ''
    OR entity_name IS NULL OR entity_name = '' OR date IS NULL OR amount_zar IS NULL))::BIGINT AS rows_loaded
FROM payment_legs
UNION ALL
SELECT 'fx_payments', count(*),
  count(*) FILTER (WHERE transaction_id IS NULL OR transaction_id = '' OR entity_id IS NULL OR entity_id = ''
    OR entity_name IS NULL OR entity_name = '' OR date IS NULL OR value_zar IS NULL),
  count(*) FILTER (WHERE NOT (transaction_id IS NULL OR transaction_id = '' OR entity_id IS NULL OR entity_id = ''
    OR entity_name IS NULL OR entity_name = '' OR date IS NULL OR value_zar IS NULL))
FROM fx_payments
UNION ALL
SELECT 'trade_instruments', count(*),
  count(*) FILTER (WHERE instrument_id IS NULL OR instrument_id = '' OR entity_id IS NULL OR entity_id = ''
    OR entity_name IS NULL OR entity_name = '' OR date IS NULL OR value_zar IS NULL),
  count(*) FILTER (WHERE NOT (instrument_id IS NULL OR instrument_id = '' OR entity_id IS NULL OR entity_id = ''
    OR entity_name IS NULL OR entity_name = '' OR date IS NULL OR value_zar IS NULL))
FROM trade_instruments
