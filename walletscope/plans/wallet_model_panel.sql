-- requires: pillar_panel, financial_panel
WITH j AS (
  SELECT p.entity_name, p.fiscal_year, p.partial_window, f.currency,
    p.spend_tb / 1e6 AS i1, p.spend_twc / 1e6 AS i2, p.spend_fcb / 1e6 AS i3,
    CASE WHEN f.revenue_zar_m IS NOT NULL THEN f.revenue_zar_m + coalesce(f.cost_of_sales_zar_m, 0) END AS w1,
    CASE WHEN f.inventory_zar_m IS NULL AND f.trade_receivables_zar_m IS NULL AND f.trade_payables_zar_m IS NULL THEN NULL
         ELSE coalesce(f.inventory_zar_m, 0) + coalesce(f.trade_receivables_zar_m, 0) + coalesce(f.trade_payables_zar_m, 0) END AS w2,
    f.revenue_zar_m * f.foreign_revenue_pct / 100.0 AS w3
  FROM pillar_panel p JOIN financial_panel f ON f.entity_name = p.entity_name AND f.fiscal_year = p.fiscal_year
), l AS (
  SELECT entity_name, fiscal_year, partial_window, currency, w1, 1 AS pillar, i1 AS internal, w1 AS wallet FROM j
  UNION ALL SELECT entity_name, fiscal_year, partial_window, currency, w1, 2, i2, w2 FROM j
  UNION ALL SELECT entity_name, fiscal_year, partial_window, currency, w1, 3, i3, w3 FROM j
)
SELECT entity_name, fiscal_year, pillar::INTEGER AS pillar, partial_window, internal, wallet,
  round_even(internal / nullif(wallet, 0) * 100, 2) AS share_pct,
  round_even(wallet - internal, 1) AS gap,
  CASE WHEN wallet IS NULL THEN 'unavailable' WHEN wallet = 0 THEN 'zero wallet'
       WHEN round_even(wallet - internal, 1) < 0 THEN 'exceeds' ELSE '' END AS flag,
  CASE WHEN w1 IS NULL THEN 'insufficient' WHEN currency IS NULL OR currency <> 'ZAR' THEN 'low' ELSE 'moderate' END AS tier
FROM l
