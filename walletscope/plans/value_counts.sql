SELECT 'payment_legs' AS ledger, 'currency' AS column_name, currency AS value, count(*)::BIGINT AS count FROM payment_legs GROUP BY currency
UNION ALL SELECT 'fx_payments', 'currency_pair', currency_pair, count(*) FROM fx_payments GROUP BY currency_pair
UNION ALL SELECT 'trade_instruments', 'status', status, count(*) FROM trade_instruments GROUP BY status
