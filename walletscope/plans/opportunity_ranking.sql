-- requires: wallet_model_snapshot
SELECT CAST(row_number() OVER (ORDER BY total_gap DESC NULLS LAST, entity_name ASC, entity_id ASC) AS INTEGER) AS rank,
       entity_id, entity_name, sector, data_vintage_flag, tier, total_internal, total_wallet, blended_share_pct, total_gap
FROM wallet_model_snapshot
