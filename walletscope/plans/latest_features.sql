-- requires: fiscal_windows, gold_trade, gold_transactional, gold_cross_border
WITH u AS (
  SELECT entity_name, 'trade' AS feature_group, year, receivables AS f1, payables AS f2, NULL::DOUBLE AS f3 FROM gold_trade
  UNION ALL SELECT entity_name, 'transactional', year, collections, supplier_payments, NULL FROM gold_transactional
  UNION ALL SELECT entity_name, 'cross_border', year, cross_border_inflows, CAST(txn_count AS DOUBLE), CAST(n_countries AS DOUBLE)
  FROM gold_cross_border
)
SELECT entity_name, feature_group, CAST(year AS INTEGER) AS year, f1, f2, f3 FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_name, feature_group ORDER BY year DESC) AS rn FROM u
) WHERE rn = 1
