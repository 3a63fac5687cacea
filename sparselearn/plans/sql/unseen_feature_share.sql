WITH runs AS (SELECT run_id FROM train_runs WHERE dataset = 'ad_impressions'),
ri AS (SELECT w.run_id, max(iteration) AS iteration FROM model_weights w JOIN runs USING (run_id) GROUP BY w.run_id),
m AS (SELECT DISTINCT w.run_id, w.feature_id FROM model_weights w JOIN ri ON w.run_id = ri.run_id AND w.iteration = ri.iteration),
e AS (SELECT feature_id FROM feature_entries WHERE feature_id IS NOT NULL)
SELECT ri.run_id,
  CAST((SELECT count(*) FROM e) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM e WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.run_id = ri.run_id AND m.feature_id = e.feature_id)) AS BIGINT) AS unseen_rows,
  CAST((SELECT count(DISTINCT feature_id) FROM e WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.run_id = ri.run_id AND m.feature_id = e.feature_id)) AS BIGINT) AS unseen_features,
  CAST((SELECT count(*) FROM m WHERE m.run_id = ri.run_id AND NOT EXISTS (SELECT 1 FROM e WHERE e.feature_id = m.feature_id)) AS BIGINT) AS model_only_features
FROM ri
