WITH
r AS (
  SELECT max(run_id) AS run_id FROM train_runs WHERE dataset = 'ad_impressions' AND status = 'finished'
),
ri AS (
  SELECT w.run_id, max(w.iteration) AS iteration FROM model_weights w JOIN r USING (run_id) GROUP BY w.run_id
),
model AS (
  SELECT DISTINCT ON (w.feature_id) w.feature_id, w.weight
  FROM model_weights w JOIN ri ON w.run_id = ri.run_id AND w.iteration = ri.iteration
)
SELECT e.sample_id, e.label, e.feature_id, e.value, m.weight
FROM feature_entries e LEFT JOIN model m ON e.feature_id = m.feature_id
WHERE EXISTS (SELECT 1 FROM r WHERE run_id IS NOT NULL)
