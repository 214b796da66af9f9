WITH names AS (
  SELECT canonical, min(display_name) AS display_name FROM entity_aliases GROUP BY canonical
), f AS (SELECT DISTINCT * FROM statement_figures)
SELECT coalesce(n.display_name, f.canonical) AS entity_name, f.canonical, f.fiscal_year, f.currency,
       r.rate_to_zar AS fx_rate_to_zar,
       CASE WHEN r.rate_to_zar IS NOT NULL AND r.currency <> 'ZAR' THEN r.rate_date END AS fx_rate_date,
       f.revenue AS revenue_m, round_even(f.revenue * r.rate_to_zar, 1) AS revenue_zar_m,
       f.cost_of_sales AS cost_of_sales_m, round_even(f.cost_of_sales * r.rate_to_zar, 1) AS cost_of_sales_zar_m,
       f.operating_expenses AS operating_expenses_m, round_even(f.operating_expenses * r.rate_to_zar, 1) AS operating_expenses_zar_m,
       f.trade_receivables AS trade_receivables_m, round_even(f.trade_receivables * r.rate_to_zar, 1) AS trade_receivables_zar_m,
       f.trade_payables AS trade_payables_m, round_even(f.trade_payables * r.rate_to_zar, 1) AS trade_payables_zar_m,
       f.inventory AS inventory_m, round_even(f.inventory * r.rate_to_zar, 1) AS inventory_zar_m,
       f.fx_gains_losses AS fx_gains_losses_m, round_even(f.fx_gains_losses * r.rate_to_zar, 1) AS fx_gains_losses_zar_m,
       f.foreign_revenue_pct, f.fiscal_year_end, f.source_file
FROM f LEFT JOIN names n ON n.canonical = f.canonical
LEFT JOIN fx_rates r ON r.currency = upper(trim(f.currency))
