WITH d AS (SELECT DISTINCT ON (run_id, iteration, feature_id) run_id, iteration, feature_id, weight FROM model_weights),
it AS (SELECT DISTINCT run_id, iteration FROM d),
pairs AS (
  SELECT run_id, iteration, lag(iteration) OVER (PARTITION BY run_id ORDER BY iteration) AS prev_iteration FROM it
),
diffs AS (
  SELECT p.run_id, p.iteration, c.weight - q.weight AS diff
  FROM pairs p
  JOIN d c ON c.run_id = p.run_id AND c.iteration = p.iteration
  JOIN d q ON q.run_id = p.run_id AND q.iteration = p.prev_iteration AND q.feature_id = c.feature_id
  WHERE NOT (CAST(c.weight AS VARCHAR) LIKE '%nan') AND NOT (CAST(q.weight AS VARCHAR) LIKE '%nan')
)
SELECT p.run_id, CAST(p.iteration AS INTEGER) AS iteration, CAST(p.prev_iteration AS INTEGER) AS prev_iteration,
       CAST(count(diff) AS BIGINT) AS common_features,
       COALESCE(sqrt(sum(diff * diff)), 0.0) AS l2_change, COALESCE(max(abs(diff)), 0.0) AS max_abs_change
FROM pairs p LEFT JOIN diffs x ON x.run_id = p.run_id AND x.iteration = p.iteration
WHERE p.prev_iteration IS NOT NULL
GROUP BY p.run_id, p.iteration, p.prev_iteration
