-- requires: entity_flow_summary, financial_panel, financial_snapshot
SELECT coalesce(s.entity_name, f.entity_name) AS entity_name,
       CASE WHEN s.entity_name IS NOT NULL AND f.entity_name IS NOT NULL THEN 'matched'
            WHEN s.entity_name IS NOT NULL THEN 'internal_only' ELSE 'external_only' END AS status,
       s.entity_id, s.txn_count, s.gross, s.net, f.fiscal_year, f.currency, f.revenue_zar_m
FROM entity_flow_summary s FULL OUTER JOIN financial_snapshot f ON s.entity_name = f.entity_name
