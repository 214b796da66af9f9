-- requires: wallet_model_snapshot
SELECT 'wallet_p1' AS measure, count(wallet_p1)::BIGINT AS value, count(*)::BIGINT AS total FROM wallet_model_snapshot
UNION ALL SELECT 'wallet_p2', count(wallet_p2), count(*) FROM wallet_model_snapshot
UNION ALL SELECT 'wallet_p3', count(wallet_p3), count(*) FROM wallet_model_snapshot
UNION ALL SELECT 'tier_' || tier, count(*), (SELECT count(*) FROM wallet_model_snapshot) FROM wallet_model_snapshot GROUP BY tier
