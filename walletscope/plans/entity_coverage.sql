-- requires: financial_panel, financial_snapshot
WITH l AS (
  SELECT DISTINCT 'payment_legs' AS ledger, entity_name FROM payment_legs WHERE entity_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'fx_payments', entity_name FROM fx_payments WHERE entity_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'trade_instruments', entity_name FROM trade_instruments WHERE entity_name IS NOT NULL
), m AS (SELECT DISTINCT entity_name FROM financial_snapshot WHERE entity_name IS NOT NULL),
led AS (SELECT * FROM (VALUES ('payment_legs'), ('fx_payments'), ('trade_instruments')) t(ledger))
SELECT ledger, entity_name, 'matched' AS status FROM l WHERE entity_name IN (SELECT entity_name FROM m)
UNION ALL SELECT ledger, entity_name, 'extra' FROM l WHERE entity_name NOT IN (SELECT entity_name FROM m)
UNION ALL SELECT led.ledger, m.entity_name, 'missing' FROM led, m
  WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.ledger = led.ledger AND l.entity_name = m.entity_name)
