-- requires: share_training_set, fx_training_set
WITH r AS (
  SELECT target, x1, x2, NULL::DOUBLE AS x3 FROM share_training_set
  UNION ALL SELECT 'foreign_revenue', x1, x2, x3 FROM fx_training_set
), l AS (
  SELECT target, 'x1' AS feature, x1 AS v FROM r
  UNION ALL SELECT target, 'x2', x2 FROM r
  UNION ALL SELECT target, 'x3', x3 FROM r WHERE target = 'foreign_revenue'
)
SELECT target, feature, count(*)::BIGINT AS n, avg(v) AS mean, stddev_pop(v) AS std_pop,
  CASE WHEN stddev_pop(v) > 0 THEN stddev_pop(v) ELSE 1.0 END AS scale
FROM l GROUP BY target, feature
