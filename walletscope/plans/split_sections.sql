WITH parts AS (
  SELECT doc_id, unnest(regexp_split_to_array(text, '(?m)^## ')) AS part,
         unnest(range(1, len(regexp_split_to_array(text, '(?m)^## ')) + 1)) AS pos
  FROM briefing_notes WHERE kind = 'briefing'
), s AS (
  SELECT doc_id, pos,
    trim(CASE WHEN strpos(part, chr(10)) > 0 THEN substr(part, 1, strpos(part, chr(10)) - 1) ELSE part END) AS heading,
    CASE WHEN strpos(part, chr(10)) > 0 THEN substr(part, strpos(part, chr(10)) + 1) ELSE '' END AS body
  FROM parts WHERE pos > 1
), c AS (
  SELECT *, trim(split_part(regexp_replace(heading, '^\d+\.\s*', ''), '—', 1)) AS client FROM s
)
SELECT doc_id, client, arg_max(heading, pos) AS heading, arg_max(body, pos) AS body FROM c GROUP BY doc_id, client
