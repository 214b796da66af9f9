-- requires: pillar_spend_by_year
SELECT entity_name, fiscal_year,
  avg(internal_spend_zar) FILTER (WHERE pillar_key = 'transactional_banking') AS spend_tb,
  avg(internal_spend_zar) FILTER (WHERE pillar_key = 'trade_working_capital') AS spend_twc,
  avg(internal_spend_zar) FILTER (WHERE pillar_key = 'foreign_cross_border') AS spend_fcb,
  avg(internal_spend_zar) FILTER (WHERE pillar_key = 'transactional_banking')
   + avg(internal_spend_zar) FILTER (WHERE pillar_key = 'trade_working_capital')
   + avg(internal_spend_zar) FILTER (WHERE pillar_key = 'foreign_cross_border') AS total_spend,
  bool_or(partial_window) AS partial_window
FROM pillar_spend_by_year GROUP BY entity_name, fiscal_year
