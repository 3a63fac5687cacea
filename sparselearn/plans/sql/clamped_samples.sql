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
),
margins AS (
  SELECT e.sample_id, CAST(max(e.label) AS INTEGER) AS label,
         COALESCE(sum(e.value * m.weight), 0.0) AS margin
  FROM feature_entries e LEFT JOIN model m ON e.feature_id = m.feature_id
  GROUP BY e.sample_id
),
scores AS (
  SELECT *, 1.0 / (1.0 + exp(-margin)) AS probability FROM margins
),
losses AS (
  SELECT *, -ln(greatest(CASE WHEN label = 1 THEN probability ELSE 1.0 - probability END, 1e-15)) AS loss
  FROM scores
)
SELECT sample_id, label, margin FROM losses
WHERE NOT (CAST(CASE WHEN label = 1 THEN probability ELSE 1.0 - probability END AS VARCHAR) LIKE '%nan')
  AND (CASE WHEN label = 1 THEN probability ELSE 1.0 - probability END) < 1e-15
