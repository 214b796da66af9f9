WITH n AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(file_name, '[-_]+', ' ', 'g'),
              '([A-Za-z])([0-9])', '\1 \2', 'g'), '([0-9])([A-Za-z])', '\1 \2', 'g') AS norm
  FROM report_files
)
SELECT doc_id, folder, target_year, file_name,
  regexp_matches(norm, '(?i)\bafs\b|\bafr\b|annual financial statement') AS is_statement,
  regexp_matches(norm, '(?i)annual report|integrated report|\biar\b') AS is_report,
  regexp_matches(norm, '(?i)circular|1h[a-z]*\d|interim|half.?year') OR regexp_matches(file_name, '(?i)circular|1h[a-z]*\d|interim|half.?year') AS is_excluded,
  CAST(list_max(list_transform(regexp_extract_all(file_name, '(20[1-2][0-9])', 1), lambda y: CAST(y AS INTEGER))) AS INTEGER) AS year_detected,
  regexp_matches(file_name, '\(\d+\)') AS is_copy
FROM n
