-- requires: fiscal_windows
SELECT l.entity_name, w.fiscal_year AS year,
       coalesce(sum(value_zar) FILTER (WHERE direction = 'inbound'), 0) AS cross_border_inflows,
       coalesce(sum(value_zar) FILTER (WHERE direction = 'outbound'), 0) AS cross_border_outflows,
       count(value_zar) FILTER (WHERE direction = 'inbound')::BIGINT AS txn_count,
       count(DISTINCT counterparty_country) FILTER (WHERE direction = 'inbound')::BIGINT AS n_countries
FROM (SELECT DISTINCT * FROM fx_payments) l
JOIN fiscal_windows w ON w.entity_name = l.entity_name AND l.date BETWEEN w.window_start AND w.window_end
GROUP BY l.entity_name, w.fiscal_year
