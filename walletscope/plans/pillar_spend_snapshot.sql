WITH pl AS (
  SELECT DISTINCT transaction_id, entity_id, entity_name, sector, date, leg_type, direction, amount_zar,
         upper(currency) AS currency, channel, beneficiary_name, reference, memo, loaded_at FROM payment_legs
), fx AS (SELECT DISTINCT * FROM fx_payments), ti AS (SELECT DISTINCT * FROM trade_instruments)
SELECT entity_id, entity_name, sector, 'transactional_banking' AS pillar_key, 'Transactional Banking' AS pillar,
       sum(amount_zar) AS internal_spend_zar, count(*) AS transaction_count
FROM pl WHERE date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY entity_id, entity_name, sector
UNION ALL
SELECT entity_id, entity_name, sector, 'trade_working_capital', 'Trade & Working Capital', sum(value_zar), count(*)
FROM ti WHERE date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY entity_id, entity_name, sector
UNION ALL
SELECT entity_id, entity_name, sector, 'foreign_cross_border', 'Foreign / Cross-Border', sum(value_zar), count(*)
FROM fx WHERE date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY entity_id, entity_name, sector
