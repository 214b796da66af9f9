SELECT count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE date + tenor_days > DATE '2026-06-30')::BIGINT AS overrun
FROM trade_instruments
