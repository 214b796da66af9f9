SELECT count(DISTINCT currency)::BIGINT AS distinct_spellings,
  count(*) FILTER (WHERE currency <> 'ZAR' AND upper(currency) = 'ZAR')::BIGINT AS case_variant_rows,
  count(*) FILTER (WHERE currency IS NULL OR upper(currency) <> 'ZAR')::BIGINT AS foreign_rows,
  CASE WHEN count(*) FILTER (WHERE currency IS NULL OR upper(currency) <> 'ZAR') > 0 THEN 'foreign'
       WHEN count(*) FILTER (WHERE currency <> 'ZAR' AND upper(currency) = 'ZAR') > 0 THEN 'case_variants'
       ELSE 'consistent' END AS verdict
FROM payment_legs
