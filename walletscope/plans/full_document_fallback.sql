-- requires: tag_pages, expand_context
WITH pages AS (SELECT DISTINCT doc_id, page_no FROM report_pages),
n AS (
  SELECT d.doc_id, (SELECT count(*) FROM expand_context e WHERE e.doc_id = d.doc_id) AS narrowed
  FROM (SELECT DISTINCT doc_id FROM report_pages) d
)
SELECT p.doc_id, p.page_no, n.narrowed::BIGINT AS narrowed, TRUE AS full_dump
FROM pages p JOIN n USING (doc_id) WHERE n.narrowed < 15
UNION ALL
SELECT e.doc_id, e.page_no, n.narrowed::BIGINT, FALSE FROM expand_context e JOIN n USING (doc_id) WHERE n.narrowed >= 15
