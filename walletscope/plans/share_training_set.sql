-- requires: fiscal_windows, gold_trade, gold_transactional, financial_panel
WITH t AS (
  SELECT g.entity_name, g.year, g.receivables AS x1, g.payables AS x2,
    g.receivables / nullif(p.trade_receivables_zar_m * 1000000.0, 0) AS l1,
    g.payables / nullif(p.trade_payables_zar_m * 1000000.0, 0) AS l2,
    'trade_receivables' AS t1, 'trade_payables' AS t2
  FROM gold_trade g JOIN financial_panel p ON p.entity_name = g.entity_name AND p.fiscal_year = g.year
  WHERE p.trade_receivables_zar_m IS NOT NULL AND p.trade_payables_zar_m IS NOT NULL
  UNION ALL
  SELECT g.entity_name, g.year, g.collections, g.supplier_payments,
    g.collections / nullif(p.revenue_zar_m * 1000000.0, 0),
    g.supplier_payments / nullif(p.cost_of_sales_zar_m * 1000000.0, 0),
    'revenue', 'cost_of_sales'
  FROM gold_transactional g JOIN financial_panel p ON p.entity_name = g.entity_name AND p.fiscal_year = g.year
  WHERE p.revenue_zar_m IS NOT NULL AND p.cost_of_sales_zar_m IS NOT NULL
), k AS (SELECT * FROM t WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND isfinite(l1) AND isfinite(l2))
SELECT t1 AS target, entity_name, CAST(year AS INTEGER) AS year, x1, x2, l1 AS label FROM k
UNION ALL
SELECT t2, entity_name, CAST(year AS INTEGER), x1, x2, l2 FROM k
