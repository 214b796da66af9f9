WITH names AS (SELECT canonical, min(display_name) AS display_name FROM entity_aliases GROUP BY canonical)
SELECT f.doc_id, f.folder, a.canonical, coalesce(n.display_name, a.canonical) AS entity_name
FROM report_files f JOIN entity_aliases a ON a.alias = lower(f.folder)
LEFT JOIN names n ON n.canonical = a.canonical
