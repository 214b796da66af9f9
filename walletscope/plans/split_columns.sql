-- requires: financial_panel
SELECT entity_name, fiscal_year, currency, trade_receivables_zar_m, trade_payables_zar_m, inventory_zar_m FROM financial_panel
