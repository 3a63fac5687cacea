WITH
runs AS (SELECT run_id FROM train_runs WHERE dataset = 'ad_impressions'),
ck AS (
  SELECT DISTINCT ON (w.run_id, w.iteration, w.feature_id) w.run_id, w.iteration, w.feature_id, w.weight
  FROM model_weights w JOIN runs USING (run_id)
),
pairs AS (SELECT DISTINCT run_id, iteration FROM ck),
samples AS (SELECT sample_id, max(label) AS label FROM feature_entries GROUP BY sample_id),
z AS (
  SELECT p.run_id, p.iteration, s.sample_id, s.label,
         COALESCE((SELECT sum(e.value * c.weight) FROM feature_entries e JOIN ck c ON c.feature_id = e.feature_id
                   WHERE e.sample_id = s.sample_id AND c.run_id = p.run_id AND c.iteration = p.iteration), 0.0) AS margin
  FROM pairs p, samples s
),
recomputed AS (
  SELECT run_id, CAST(iteration AS INTEGER) AS iteration,
         sum(-ln(greatest(CASE WHEN label = 1 THEN 1.0 / (1.0 + exp(-margin)) ELSE 1.0 - 1.0 / (1.0 + exp(-margin)) END, 1e-15))) AS loss
  FROM z GROUP BY run_id, iteration
)
SELECT run_id, iteration, loss FROM recomputed
