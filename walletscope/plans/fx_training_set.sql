-- requires: fiscal_windows, gold_cross_border, financial_panel
WITH j AS (
  SELECT g.entity_name, g.year, g.cross_border_inflows, g.txn_count, g.n_countries,
    g.cross_border_inflows / nullif(p.revenue_zar_m * 1000000.0 * p.foreign_revenue_pct / 100.0, 0) AS share
  FROM gold_cross_border g JOIN financial_panel p ON p.entity_name = g.entity_name AND p.fiscal_year = g.year
)
SELECT entity_name, CAST(year AS INTEGER) AS year,
  ln(greatest(cross_border_inflows, 1.0)) AS x1, ln(greatest(CAST(txn_count AS DOUBLE), 1.0)) AS x2,
  ln(greatest(CAST(n_countries AS DOUBLE), 1.0)) AS x3, ln(share) AS label
FROM j WHERE share IS NOT NULL AND isfinite(share) AND share > 0
