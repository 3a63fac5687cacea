WITH ri AS (SELECT run_id, max(iteration) AS iteration FROM model_weights GROUP BY run_id),
s AS (
  SELECT w.run_id, w.iteration, count(DISTINCT w.feature_id) AS features,
         count(DISTINCT w.feature_id) FILTER (WHERE (CAST(w.weight AS VARCHAR) LIKE '%nan')) AS nan_weights, max(w.written_at) AS written_at
  FROM model_weights w JOIN ri ON w.run_id = ri.run_id AND w.iteration = ri.iteration GROUP BY w.run_id, w.iteration
)
SELECT t.run_id, s.iteration, CAST(COALESCE(s.features, 0) AS BIGINT) AS features,
       CAST(COALESCE(s.nan_weights, 0) AS BIGINT) AS nan_weights,
       s.iteration IS NOT NULL AND COALESCE(s.nan_weights, 0) = 0 AS usable, s.written_at
FROM train_runs t LEFT JOIN s USING (run_id)
