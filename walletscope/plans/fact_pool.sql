-- requires: pillar_spend_snapshot, pillar_mix_snapshot, financial_panel, financial_snapshot, wallet_proxies, wallet_model_snapshot
WITH j AS (SELECT m.*, p.foreign_pct FROM wallet_model_snapshot m LEFT JOIN wallet_proxies p USING (entity_name)),
f AS (
  SELECT entity_name, 'percent' AS kind, 'share_pct_p1' AS fact_name, share_pct_p1 AS value FROM j
  UNION ALL SELECT entity_name, 'percent', 'share_pct_p2', share_pct_p2 FROM j
  UNION ALL SELECT entity_name, 'percent', 'share_pct_p3', share_pct_p3 FROM j
  UNION ALL SELECT entity_name, 'percent', 'blended_share_pct', blended_share_pct FROM j
  UNION ALL SELECT entity_name, 'percent', 'foreign_pct', foreign_pct FROM j
  UNION ALL SELECT entity_name, 'money', 'internal_p1', internal_p1 FROM j
  UNION ALL SELECT entity_name, 'money', 'wallet_p1', wallet_p1 FROM j
  UNION ALL SELECT entity_name, 'money', 'gap_p1', gap_p1 FROM j
  UNION ALL SELECT entity_name, 'money', 'internal_p2', internal_p2 FROM j
  UNION ALL SELECT entity_name, 'money', 'wallet_p2', wallet_p2 FROM j
  UNION ALL SELECT entity_name, 'money', 'gap_p2', gap_p2 FROM j
  UNION ALL SELECT entity_name, 'money', 'internal_p3', internal_p3 FROM j
  UNION ALL SELECT entity_name, 'money', 'wallet_p3', wallet_p3 FROM j
  UNION ALL SELECT entity_name, 'money', 'gap_p3', gap_p3 FROM j
  UNION ALL SELECT entity_name, 'money', 'total_internal', total_internal FROM j
  UNION ALL SELECT entity_name, 'money', 'total_wallet', total_wallet FROM j
  UNION ALL SELECT entity_name, 'money', 'total_gap', total_gap FROM j
)
SELECT DISTINCT entity_name, kind, fact_name, value FROM f WHERE value IS NOT NULL
