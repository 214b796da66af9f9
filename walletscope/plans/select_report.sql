-- requires: classify_filenames
WITH g AS (
  SELECT folder, target_year, bool_or(NOT is_excluded) AS any_usable FROM classify_filenames GROUP BY ALL
), u AS (
  SELECT c.*, g.any_usable, (NOT c.is_excluded OR NOT g.any_usable) AS usable
  FROM classify_filenames c JOIN g USING (folder, target_year)
), t AS (
  SELECT folder, target_year, bool_or(usable AND is_statement) AS has_stmt, bool_or(usable AND is_report) AS has_rep
  FROM u GROUP BY ALL
), c AS (
  SELECT u.*, t.has_stmt,
    usable AND CASE WHEN t.has_stmt THEN is_statement WHEN t.has_rep THEN is_report ELSE TRUE END AS cand
  FROM u JOIN t USING (folder, target_year)
)
SELECT folder, target_year, doc_id, file_name,
  CASE WHEN has_stmt THEN 'afs_match' ELSE 'fallback_no_afs_label' END AS method, year_detected,
  NOT any_usable AS exclusion_relaxed
FROM (
  SELECT *, row_number() OVER (PARTITION BY folder, target_year
    ORDER BY cand DESC, year_detected DESC NULLS LAST, is_copy ASC, file_name ASC, doc_id ASC) AS rn FROM c
) WHERE rn = 1
