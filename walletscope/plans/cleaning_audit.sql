WITH clean AS (
  SELECT DISTINCT transaction_id, entity_id, entity_name, sector, date, leg_type, direction, amount_zar,
         upper(currency) AS currency, channel, beneficiary_name, reference, memo, loaded_at FROM payment_legs
), r AS (SELECT count(*) AS raw_rows, list_sort(list_distinct(list(currency))) AS spellings_before FROM payment_legs),
c AS (SELECT count(*) AS clean_rows, list_sort(list_distinct(list(currency))) AS spellings_after,
             count(*) FILTER (WHERE currency IS NULL OR currency <> 'ZAR') AS non_base_rows FROM clean)
SELECT raw_rows::BIGINT AS raw_rows, clean_rows::BIGINT AS clean_rows, (raw_rows - clean_rows)::BIGINT AS dropped_rows,
       CASE WHEN raw_rows > 0 THEN round_even(100.0 * (raw_rows - clean_rows) / raw_rows, 4) ELSE 0.0 END AS dropped_pct,
       spellings_before, spellings_after, non_base_rows::BIGINT AS non_base_rows
FROM r, c
