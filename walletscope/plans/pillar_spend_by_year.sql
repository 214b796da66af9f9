-- requires: fiscal_windows
WITH pl AS (
  SELECT DISTINCT transaction_id, entity_id, entity_name, sector, date, leg_type, direction, amount_zar,
         upper(currency) AS currency, channel, beneficiary_name, reference, memo, loaded_at FROM payment_legs
), rows_ AS (
  SELECT entity_name, date, 'transactional_banking' AS pillar_key, amount_zar AS amount FROM pl
  UNION ALL SELECT entity_name, date, 'trade_working_capital', value_zar FROM (SELECT DISTINCT * FROM trade_instruments)
  UNION ALL SELECT entity_name, date, 'foreign_cross_border', value_zar FROM (SELECT DISTINCT * FROM fx_payments)
), cw AS (
  SELECT entity_name, fiscal_year, greatest(window_start, DATE '2023-07-01') AS window_start,
         least(window_end, DATE '2026-06-30') AS window_end,
         (window_start < DATE '2023-07-01' OR window_end > DATE '2026-06-30') AS partial_window
  FROM fiscal_windows WHERE window_end >= DATE '2023-07-01' AND window_start <= DATE '2026-06-30'
), grid AS (
  SELECT cw.*, p.pillar_key FROM cw,
  (VALUES ('transactional_banking'), ('trade_working_capital'), ('foreign_cross_border')) p(pillar_key)
)
SELECT g.entity_name, g.fiscal_year, g.pillar_key, g.window_start, g.window_end, g.partial_window,
       CAST(g.window_end - g.window_start + 1 AS INTEGER) AS window_days,
       coalesce(sum(r.amount), 0) AS internal_spend_zar, count(r.amount)::BIGINT AS transaction_count
FROM grid g LEFT JOIN rows_ r ON r.entity_name = g.entity_name AND r.pillar_key = g.pillar_key
  AND r.date BETWEEN g.window_start AND g.window_end
GROUP BY ALL
