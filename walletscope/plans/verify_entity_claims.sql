-- requires: split_sections, extract_claims, pillar_spend_snapshot, pillar_mix_snapshot, financial_panel, financial_snapshot, wallet_proxies, wallet_model_snapshot, fact_pool
WITH c AS (
  SELECT * FROM extract_claims WHERE client IN (SELECT entity_name FROM wallet_model_snapshot)
), s AS (
  SELECT c.*,
    EXISTS (SELECT 1 FROM fact_pool f WHERE f.entity_name = c.client AND f.kind = c.kind
            AND CASE WHEN f.value = 0 THEN abs(c.value) < 1e-6
                     ELSE abs(c.value - f.value) / abs(f.value) <= 0.015 OR abs(c.value - f.value) <= 0.5 END) AS own,
    c.kind = 'percent' AND EXISTS (SELECT 1 FROM wallet_model_snapshot m WHERE m.blended_share_pct IS NOT NULL
            AND CASE WHEN m.blended_share_pct = 0 THEN abs(c.value) < 1e-6
                     ELSE abs(c.value - m.blended_share_pct) / abs(m.blended_share_pct) <= 0.015
                          OR abs(c.value - m.blended_share_pct) <= 0.5 END) AS pool
  FROM c
)
SELECT doc_id, client, pos, kind, value,
  CASE WHEN own THEN 'client' WHEN pool THEN 'portfolio' ELSE 'none' END AS scope, own OR pool AS verified
FROM s
