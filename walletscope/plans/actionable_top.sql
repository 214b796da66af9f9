-- requires: opportunity_ranking
SELECT rank, entity_name, total_gap, blended_share_pct FROM opportunity_ranking
WHERE tier = 'moderate' ORDER BY rank LIMIT 5
