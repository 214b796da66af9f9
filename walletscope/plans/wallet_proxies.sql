-- requires: financial_panel, financial_snapshot
WITH fp AS (
  SELECT entity_name, arg_min(foreign_revenue_pct, source_file) AS foreign_pct
  FROM financial_panel WHERE fiscal_year = 2025 AND foreign_revenue_pct IS NOT NULL GROUP BY entity_name
)
SELECT s.entity_name,
       CASE WHEN revenue_zar_m IS NOT NULL THEN revenue_zar_m + coalesce(cost_of_sales_zar_m, 0) END AS wallet_p1,
       cost_of_sales_zar_m IS NULL AS cost_missing,
       CASE WHEN inventory_zar_m IS NULL AND trade_receivables_zar_m IS NULL AND trade_payables_zar_m IS NULL THEN NULL
            ELSE coalesce(inventory_zar_m, 0) + coalesce(trade_receivables_zar_m, 0) + coalesce(trade_payables_zar_m, 0) END AS wallet_p2,
       revenue_zar_m * fp.foreign_pct / 100.0 AS wallet_p3,
       fp.foreign_pct,
       fp.foreign_pct IS NOT NULL AS pillar3_estimated
FROM financial_snapshot s LEFT JOIN fp ON fp.entity_name = s.entity_name
