WITH c AS (
  SELECT 'payment_legs' AS ledger, * FROM (UNPIVOT (SELECT
    count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id, count(*) FILTER (WHERE entity_id IS NULL) AS entity_id,
    count(*) FILTER (WHERE entity_name IS NULL) AS entity_name, count(*) FILTER (WHERE sector IS NULL) AS sector,
    count(*) FILTER (WHERE date IS NULL) AS date, count(*) FILTER (WHERE leg_type IS NULL) AS leg_type,
    count(*) FILTER (WHERE direction IS NULL) AS direction, count(*) FILTER (WHERE amount_zar IS NULL) AS amount_zar,
    count(*) FILTER (WHERE currency IS NULL) AS currency, count(*) FILTER (WHERE channel IS NULL) AS channel,
    count(*) FILTER (WHERE beneficiary_name IS NULL) AS beneficiary_name, count(*) FILTER (WHERE reference IS NULL) AS reference,
    count(*) FILTER (WHERE memo IS NULL) AS memo, count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at FROM payment_legs)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'fx_payments', * FROM (UNPIVOT (SELECT
    count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id, count(*) FILTER (WHERE entity_id IS NULL) AS entity_id,
    count(*) FILTER (WHERE entity_name IS NULL) AS entity_name, count(*) FILTER (WHERE sector IS NULL) AS sector,
    count(*) FILTER (WHERE date IS NULL) AS date, count(*) FILTER (WHERE direction IS NULL) AS direction,
    count(*) FILTER (WHERE currency_pair IS NULL) AS currency_pair, count(*) FILTER (WHERE value_zar IS NULL) AS value_zar,
    count(*) FILTER (WHERE counterparty_country IS NULL) AS counterparty_country, count(*) FILTER (WHERE corridor_type IS NULL) AS corridor_type,
    count(*) FILTER (WHERE beneficiary_name IS NULL) AS beneficiary_name, count(*) FILTER (WHERE reference IS NULL) AS reference,
    count(*) FILTER (WHERE memo IS NULL) AS memo, count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at FROM fx_payments)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL
  SELECT 'trade_instruments', * FROM (UNPIVOT (SELECT
    count(*) FILTER (WHERE instrument_id IS NULL) AS instrument_id, count(*) FILTER (WHERE entity_id IS NULL) AS entity_id,
    count(*) FILTER (WHERE entity_name IS NULL) AS entity_name, count(*) FILTER (WHERE sector IS NULL) AS sector,
    count(*) FILTER (WHERE date IS NULL) AS date, count(*) FILTER (WHERE instrument_type IS NULL) AS instrument_type,
    count(*) FILTER (WHERE direction IS NULL) AS direction, count(*) FILTER (WHERE tenor_days IS NULL) AS tenor_days,
    count(*) FILTER (WHERE value_zar IS NULL) AS value_zar, count(*) FILTER (WHERE counterparty_country IS NULL) AS counterparty_country,
    count(*) FILTER (WHERE commodity_or_contract_type IS NULL) AS commodity_or_contract_type, count(*) FILTER (WHERE status IS NULL) AS status,
    count(*) FILTER (WHERE beneficiary_name IS NULL) AS beneficiary_name, count(*) FILTER (WHERE reference IS NULL) AS reference,
    count(*) FILTER (WHERE memo IS NULL) AS memo, count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at FROM trade_instruments)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
), n AS (
  SELECT 'payment_legs' AS ledger, count(*) AS rows FROM payment_legs UNION ALL SELECT 'fx_payments', count(*) FROM fx_payments
  UNION ALL SELECT 'trade_instruments', count(*) FROM trade_instruments
), t AS (
  SELECT * FROM (VALUES ('date', 'date'), ('amount_zar', 'double'), ('value_zar', 'double'), ('tenor_days', 'int'), ('loaded_at', 'timestamp')) v(column_name, data_type)
)
SELECT c.ledger, c.column_name, coalesce(t.data_type, 'string') AS data_type, c.null_count::BIGINT AS null_count,
  CASE WHEN n.rows > 0 THEN round_even(100.0 * c.null_count / n.rows, 2) ELSE 0.0 END AS null_pct
FROM c JOIN n USING (ledger) LEFT JOIN t USING (column_name)
