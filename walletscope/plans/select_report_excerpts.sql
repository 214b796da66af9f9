-- requires: classify_filenames, select_report, tag_pages, expand_context, full_document_fallback
WITH names AS (SELECT canonical, min(display_name) AS display_name FROM entity_aliases GROUP BY canonical),
canon AS (SELECT f.doc_id, a.canonical FROM report_files f JOIN entity_aliases a ON a.alias = lower(f.folder)),
texted AS (SELECT DISTINCT doc_id FROM report_pages),
kept AS (
  SELECT doc_id, any_value(narrowed) AS narrowed, any_value(full_dump) AS full_dump, list_sort(list(page_no)) AS pages
  FROM full_document_fallback GROUP BY doc_id
)
SELECT s.folder, s.target_year, s.doc_id, c.canonical, t.doc_id IS NOT NULL AS has_text,
  CASE WHEN t.doc_id IS NOT NULL THEN k.narrowed ELSE 0 END::BIGINT AS narrowed,
  CASE WHEN t.doc_id IS NOT NULL THEN k.full_dump END AS full_dump,
  CASE WHEN t.doc_id IS NOT NULL THEN k.pages ELSE []::INTEGER[] END AS pages
FROM select_report s LEFT JOIN canon c USING (doc_id) LEFT JOIN texted t USING (doc_id) LEFT JOIN kept k USING (doc_id)
