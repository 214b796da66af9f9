WITH clean AS (
  SELECT DISTINCT transaction_id, entity_id, entity_name, sector, date, leg_type, direction, amount_zar,
         upper(currency) AS currency, channel, beneficiary_name, reference, memo, loaded_at FROM payment_legs
)
SELECT entity_id, entity_name, sector, count(*)::BIGINT AS txn_count, sum(amount_zar) AS gross,
       coalesce(sum(amount_zar) FILTER (WHERE direction = 'inbound'), 0) AS inbound,
       coalesce(sum(amount_zar) FILTER (WHERE direction = 'outbound'), 0) AS outbound,
       coalesce(sum(amount_zar) FILTER (WHERE direction = 'inbound'), 0) - coalesce(sum(amount_zar) FILTER (WHERE direction = 'outbound'), 0) AS net,
       min(date) AS first_date, max(date) AS last_date
FROM clean GROUP BY entity_id, entity_name, sector
