-- requires: pillar_spend_snapshot
WITH w AS (
  SELECT entity_id, entity_name, sector,
    coalesce(sum(internal_spend_zar) FILTER (WHERE pillar_key = 'transactional_banking'), 0) AS spend_tb,
    coalesce(sum(internal_spend_zar) FILTER (WHERE pillar_key = 'trade_working_capital'), 0) AS spend_twc,
    coalesce(sum(internal_spend_zar) FILTER (WHERE pillar_key = 'foreign_cross_border'), 0) AS spend_fcb,
    coalesce(sum(transaction_count) FILTER (WHERE pillar_key = 'transactional_banking'), 0)::BIGINT AS count_tb,
    coalesce(sum(transaction_count) FILTER (WHERE pillar_key = 'trade_working_capital'), 0)::BIGINT AS count_twc,
    coalesce(sum(transaction_count) FILTER (WHERE pillar_key = 'foreign_cross_border'), 0)::BIGINT AS count_fcb
  FROM pillar_spend_snapshot GROUP BY entity_id, entity_name, sector
)
SELECT *, spend_tb + spend_twc + spend_fcb AS total_spend, count_tb + count_twc + count_fcb AS total_count,
  round_even(spend_tb / nullif(spend_tb + spend_twc + spend_fcb, 0), 4) AS frac_tb,
  round_even(spend_twc / nullif(spend_tb + spend_twc + spend_fcb, 0), 4) AS frac_twc,
  round_even(spend_fcb / nullif(spend_tb + spend_twc + spend_fcb, 0), 4) AS frac_fcb
FROM w
