-- requires: financial_panel, financial_snapshot
WITH m AS (SELECT DISTINCT entity_name FROM financial_snapshot WHERE entity_name IS NOT NULL),
l AS (
  SELECT entity_name FROM payment_legs UNION SELECT entity_name FROM fx_payments UNION SELECT entity_name FROM trade_instruments
), x AS (SELECT DISTINCT entity_name FROM l WHERE entity_name IS NOT NULL AND entity_name NOT IN (SELECT entity_name FROM m))
SELECT DISTINCT x.entity_name AS extra_name, m.entity_name AS master_name
FROM x JOIN m ON trim(regexp_replace(lower(x.entity_name), '[\s\p{Z}]+', ' ', 'g')) = trim(regexp_replace(lower(m.entity_name), '[\s\p{Z}]+', ' ', 'g'))
