-- requires: split_sections, extract_claims, pillar_spend_snapshot, pillar_mix_snapshot, financial_panel, financial_snapshot, wallet_proxies, wallet_model_snapshot, fact_pool, verify_entity_claims, verify_tier_claims
WITH n AS (
  SELECT doc_id, client, count(*) AS numeric_total, count(*) FILTER (WHERE verified) AS numeric_verified,
    list(value ORDER BY pos) FILTER (WHERE NOT verified) AS failed
  FROM verify_entity_claims GROUP BY doc_id, client
), k AS (
  SELECT coalesce(n.doc_id, t.doc_id) AS doc_id, coalesce(n.client, t.client) AS client,
    coalesce(n.numeric_total, 0) AS numeric_total, coalesce(n.numeric_verified, 0) AS numeric_verified,
    t.verified AS tier_ok, n.failed
  FROM n FULL OUTER JOIN verify_tier_claims t ON t.doc_id = n.doc_id AND t.client = n.client
)
SELECT doc_id, client, numeric_total::BIGINT AS numeric_total, numeric_verified::BIGINT AS numeric_verified, tier_ok,
  CASE WHEN numeric_verified = numeric_total AND coalesce(tier_ok, TRUE) THEN 'PASS' ELSE 'REVIEW' END AS status,
  coalesce(failed, []::DOUBLE[]) AS failed_values
FROM k
