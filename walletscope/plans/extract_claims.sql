-- requires: split_sections
WITH m AS (
  SELECT doc_id, client,
    list_transform(regexp_extract_all(body, '(-?\d+(?:\.\d+)?)\s*%', 1), lambda v: {'kind': 'percent', 'value': CAST(v AS DOUBLE)})
    || list_transform(
         list_zip(regexp_extract_all(body, '(?i)R\s?(-?\d+(?:[.,]\d+)?)\s*(trillion|bn|billion|million|m)\b', 1),
                  regexp_extract_all(body, '(?i)R\s?(-?\d+(?:[.,]\d+)?)\s*(trillion|bn|billion|million|m)\b', 2)),
         lambda z: {'kind': 'money', 'value': CAST(replace(z[1], ',', '') AS DOUBLE) *
           CASE lower(z[2]) WHEN 'trillion' THEN 1000000.0 WHEN 'bn' THEN 1000.0 WHEN 'billion' THEN 1000.0 ELSE 1.0 END}) AS claims
  FROM split_sections
)
SELECT doc_id, client, CAST(i - 1 AS INTEGER) AS pos, claims[i].kind AS kind, claims[i].value AS value
FROM (SELECT *, unnest(range(1, len(claims) + 1)) AS i FROM m)
