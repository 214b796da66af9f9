-- requires: fiscal_windows
SELECT l.entity_name, w.fiscal_year AS year,
       coalesce(sum(value_zar) FILTER (WHERE status IN ('active', 'issued') AND instrument_type = 'letters_of_credit' AND direction = 'import'), 0) AS payables,
       coalesce(sum(value_zar) FILTER (WHERE status IN ('active', 'issued') AND direction = 'export'
                AND instrument_type IN ('letters_of_credit', 'export_collections')), 0) AS receivables
FROM (SELECT DISTINCT * FROM trade_instruments) l
JOIN fiscal_windows w ON w.entity_name = l.entity_name AND l.date BETWEEN w.window_start AND w.window_end
GROUP BY l.entity_name, w.fiscal_year
