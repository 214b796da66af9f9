-- requires: fiscal_windows
SELECT l.entity_name, w.fiscal_year AS year,
       coalesce(sum(amount_zar) FILTER (WHERE leg_type = 'collections'), 0) AS collections,
       coalesce(sum(amount_zar) FILTER (WHERE leg_type = 'supplier_payments'), 0) AS supplier_payments
FROM (SELECT DISTINCT * FROM payment_legs) l
JOIN fiscal_windows w ON w.entity_name = l.entity_name AND l.date BETWEEN w.window_start AND w.window_end
GROUP BY l.entity_name, w.fiscal_year
