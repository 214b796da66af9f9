-- requires: financial_panel
SELECT entity_name, fiscal_year,
       CASE WHEN fiscal_year IS NULL THEN 'unknown' WHEN fiscal_year >= 2025 THEN 'current' ELSE 'stale' END AS data_vintage_flag,
       currency, revenue_zar_m, cost_of_sales_zar_m, trade_receivables_zar_m, trade_payables_zar_m, inventory_zar_m
FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_name
            ORDER BY fiscal_year DESC NULLS LAST, source_file ASC NULLS LAST, revenue_zar_m DESC NULLS LAST) AS rn
  FROM financial_panel
) WHERE rn = 1
