-- requires: fiscal_windows, gold_trade, gold_transactional, gold_cross_border, financial_panel, share_training_set, fx_training_set
WITH fitted AS (
  SELECT 'trade' AS g WHERE (SELECT count(DISTINCT entity_name) FROM share_training_set WHERE target = 'trade_receivables') >= 2
  UNION ALL SELECT 'transactional' WHERE (SELECT count(DISTINCT entity_name) FROM share_training_set WHERE target = 'revenue') >= 2
  UNION ALL SELECT 'cross_border' WHERE (SELECT count(DISTINCT entity_name) FROM fx_training_set) >= 2
), names AS (
  SELECT entity_name FROM gold_trade WHERE 'trade' IN (SELECT g FROM fitted)
  UNION SELECT entity_name FROM gold_transactional WHERE 'transactional' IN (SELECT g FROM fitted)
  UNION SELECT entity_name FROM gold_cross_border WHERE 'cross_border' IN (SELECT g FROM fitted)
), q AS (
  SELECT question_id, lower(text) AS t, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS toks FROM analyst_questions
), w AS (
  SELECT entity_name, lower(entity_name) AS lname,
    list_filter(string_split_regex(trim(lower(entity_name)), '\s+'),
                lambda x: length(x) >= 3 AND x NOT IN ('holdings', 'group', 'limited', 'ltd', 'corporation')) AS words
  FROM names WHERE entity_name IS NOT NULL
), m AS (
  SELECT q.question_id, w.entity_name FROM q, w
  WHERE contains(q.t, w.lname) OR len(list_intersect(q.toks, w.words)) > 0
)
SELECT question_id, entity_name FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY length(entity_name) DESC, entity_name) AS rn FROM m
) WHERE rn = 1
