-- requires: pillar_mix_snapshot, financial_panel, financial_snapshot, wallet_proxies
WITH j AS (
  SELECT m.entity_id, m.entity_name, m.sector, s.fiscal_year, s.data_vintage_flag, s.currency,
         m.spend_tb / 1e6 AS internal_p1, p.wallet_p1,
         m.spend_twc / 1e6 AS internal_p2, p.wallet_p2,
         m.spend_fcb / 1e6 AS internal_p3, p.wallet_p3, p.pillar3_estimated
  FROM pillar_mix_snapshot m
  LEFT JOIN financial_snapshot s ON s.entity_name = m.entity_name
  LEFT JOIN wallet_proxies p ON p.entity_name = m.entity_name
), k AS (
  SELECT *,
    round_even(internal_p1 / nullif(wallet_p1, 0) * 100, 1) AS share_pct_p1, round_even(wallet_p1 - internal_p1, 1) AS gap_p1,
    round_even(internal_p2 / nullif(wallet_p2, 0) * 100, 1) AS share_pct_p2, round_even(wallet_p2 - internal_p2, 1) AS gap_p2,
    round_even(internal_p3 / nullif(wallet_p3, 0) * 100, 1) AS share_pct_p3, round_even(wallet_p3 - internal_p3, 1) AS gap_p3,
    internal_p1 + internal_p2 + internal_p3 AS total_internal,
    CASE WHEN wallet_p1 IS NOT NULL THEN coalesce(wallet_p1, 0) + coalesce(wallet_p2, 0) + coalesce(wallet_p3, 0) END AS total_wallet
  FROM j
)
SELECT entity_id, entity_name, sector, fiscal_year, data_vintage_flag, currency,
  CASE WHEN wallet_p1 IS NULL THEN 'insufficient' WHEN currency IS NULL OR currency <> 'ZAR' THEN 'low' ELSE 'moderate' END AS tier,
  internal_p1, wallet_p1, share_pct_p1, gap_p1,
  CASE WHEN wallet_p1 IS NULL THEN 'unavailable' WHEN gap_p1 < 0 THEN 'exceeds' ELSE '' END AS flag_p1,
  internal_p2, wallet_p2, share_pct_p2, gap_p2,
  CASE WHEN wallet_p2 IS NULL THEN 'unavailable' WHEN gap_p2 < 0 THEN 'exceeds' ELSE '' END AS flag_p2,
  internal_p3, wallet_p3, share_pct_p3, gap_p3,
  CASE WHEN wallet_p3 IS NULL THEN 'unavailable' WHEN gap_p3 < 0 THEN 'exceeds' ELSE '' END AS flag_p3,
  pillar3_estimated, total_internal, total_wallet,
  round_even(total_internal / nullif(total_wallet, 0) * 100, 1) AS blended_share_pct,
  round_even(total_wallet - total_internal, 1) AS total_gap
FROM k
