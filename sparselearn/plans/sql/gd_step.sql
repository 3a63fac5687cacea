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
info AS (SELECT t.step_size * pow(0.95, ri.iteration) AS step FROM ri JOIN train_runs t USING (run_id)),
counts AS (SELECT feature_id, count(value) AS n FROM feature_entries WHERE feature_id IS NOT NULL GROUP BY feature_id),
w0 AS (
  SELECT COALESCE(c.feature_id, m.feature_id) AS feature_id, COALESCE(c.n, 0) AS n,
         COALESCE(m.weight, 0.001) AS weight
  FROM counts c FULL OUTER JOIN model m ON c.feature_id = m.feature_id
),
margin AS (
  SELECT e.sample_id, max(e.label) AS label, COALESCE(sum(e.value * w0.weight), 0.0) AS z
  FROM feature_entries e LEFT JOIN w0 ON e.feature_id = w0.feature_id GROUP BY e.sample_id
),
g AS (
  SELECT e.feature_id, sum((e.label - 1.0 / (1.0 + exp(-m.z))) * e.value) AS g
  FROM feature_entries e JOIN margin m USING (sample_id) WHERE e.feature_id IS NOT NULL GROUP BY e.feature_id
)
SELECT w0.feature_id, w0.weight + (SELECT step FROM info) * (COALESCE(g.g, 0.0) - 0.01 * w0.n * w0.weight) AS weight
FROM w0 LEFT JOIN g USING (feature_id)
WHERE EXISTS (SELECT 1 FROM info)
