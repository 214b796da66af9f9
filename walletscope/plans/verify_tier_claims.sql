-- requires: split_sections, pillar_spend_snapshot, pillar_mix_snapshot, financial_panel, financial_snapshot, wallet_proxies, wallet_model_snapshot
WITH s AS (
  SELECT doc_id, client, regexp_extract(heading || chr(10) || body, 'Reliability:\s*([A-Za-z]+)', 1) AS stated FROM split_sections
), t AS (SELECT entity_name, min(tier) AS actual FROM wallet_model_snapshot GROUP BY entity_name)
SELECT s.doc_id, s.client, s.stated, t.actual, lower(s.stated) = lower(t.actual) AS verified
FROM s JOIN t ON t.entity_name = s.client WHERE s.stated <> ''
