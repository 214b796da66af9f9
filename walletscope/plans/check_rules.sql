SELECT 'payment_legs' AS ledger, 'amount_nonpositive' AS rule,
  count(*) FILTER (WHERE amount_zar <= 0)::BIGINT AS violations, count(*) FILTER (WHERE amount_zar IS NULL)::BIGINT AS nulls, NULL::BIGINT AS max_value FROM payment_legs
UNION ALL SELECT 'payment_legs', 'direction_off_list', count(*) FILTER (WHERE direction NOT IN ('inbound', 'outbound')), count(*) FILTER (WHERE direction IS NULL), NULL FROM payment_legs
UNION ALL SELECT 'payment_legs', 'leg_type_off_list', count(*) FILTER (WHERE leg_type NOT IN ('collections', 'supplier_payments', 'intercompany_sweeps', 'tax', 'payroll')), count(*) FILTER (WHERE leg_type IS NULL), NULL FROM payment_legs
UNION ALL SELECT 'payment_legs', 'channel_off_list', count(*) FILTER (WHERE channel NOT IN ('EFT', 'SWIFT', 'Internal Transfer', 'RTC', 'Debit Order')), count(*) FILTER (WHERE channel IS NULL), NULL FROM payment_legs
UNION ALL SELECT 'fx_payments', 'amount_nonpositive', count(*) FILTER (WHERE value_zar <= 0), count(*) FILTER (WHERE value_zar IS NULL), NULL FROM fx_payments
UNION ALL SELECT 'fx_payments', 'direction_off_list', count(*) FILTER (WHERE direction NOT IN ('inbound', 'outbound')), count(*) FILTER (WHERE direction IS NULL), NULL FROM fx_payments
UNION ALL SELECT 'fx_payments', 'corridor_off_list', count(*) FILTER (WHERE corridor_type NOT IN ('intercompany', 'trade', 'other')), count(*) FILTER (WHERE corridor_type IS NULL), NULL FROM fx_payments
UNION ALL SELECT 'fx_payments', 'country_blank', count(*) FILTER (WHERE trim(counterparty_country) = ''), count(*) FILTER (WHERE counterparty_country IS NULL), NULL FROM fx_payments
UNION ALL SELECT 'trade_instruments', 'amount_nonpositive', count(*) FILTER (WHERE value_zar <= 0), count(*) FILTER (WHERE value_zar IS NULL), NULL FROM trade_instruments
UNION ALL SELECT 'trade_instruments', 'direction_off_list', count(*) FILTER (WHERE direction NOT IN ('export', 'import')), count(*) FILTER (WHERE direction IS NULL), NULL FROM trade_instruments
UNION ALL SELECT 'trade_instruments', 'instrument_off_list', count(*) FILTER (WHERE instrument_type NOT IN ('letters_of_credit', 'export_collections', 'guarantees')), count(*) FILTER (WHERE instrument_type IS NULL), NULL FROM trade_instruments
UNION ALL SELECT 'trade_instruments', 'status_off_list', count(*) FILTER (WHERE status NOT IN ('issued', 'settled', 'active', 'expired')), count(*) FILTER (WHERE status IS NULL), NULL FROM trade_instruments
UNION ALL SELECT 'trade_instruments', 'tenor_out_of_range', count(*) FILTER (WHERE tenor_days <= 0 OR tenor_days > 3650), count(*) FILTER (WHERE tenor_days IS NULL), max(tenor_days) FROM trade_instruments
