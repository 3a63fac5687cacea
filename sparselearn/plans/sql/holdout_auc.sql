WITH
chosen AS (
  SELECT dataset, max(run_id) AS run_id FROM train_runs
  WHERE status = 'finished' AND dataset IN ('spam_urls', 'news_quality') GROUP BY dataset
),
ri AS (SELECT w.run_id, max(w.iteration) AS iteration FROM model_weights w JOIN chosen USING (run_id) GROUP BY w.run_id),
model AS (
  SELECT DISTINCT ON (c.dataset, w.feature_id) c.dataset, w.feature_id, w.weight
  FROM model_weights w JOIN ri ON w.run_id = ri.run_id AND w.iteration = ri.iteration JOIN chosen c ON c.run_id = w.run_id
),
long AS (
  SELECT s.dataset, s.sample_id, s.label, s.split, s.event_time, s.ingested_at, f.feature_id AS feature_id, f.value AS value
  FROM (SELECT *, unnest(features) AS f FROM sparse_samples WHERE len(features) > 0) s
  UNION ALL
  SELECT dataset, sample_id, label, split, event_time, ingested_at, NULL, NULL
  FROM sparse_samples WHERE features IS NULL OR len(features) = 0
),
scored AS (
  SELECT l.dataset, c.run_id, l.sample_id, max(l.label) AS label, any_value(l.split) AS split,
         any_value(l.event_time) AS event_time, any_value(l.ingested_at) AS ingested_at,
         CASE WHEN bool_or((l.feature_id IS NOT NULL AND NOT isfinite(l.value)) OR (CAST(COALESCE(m.weight, 0.0) AS VARCHAR) LIKE '%nan'))
              THEN NULL ELSE 1.0 / (1.0 + exp(-COALESCE(sum(l.value * m.weight), 0.0))) END AS probability
  FROM long l JOIN chosen c USING (dataset)
  LEFT JOIN model m ON m.dataset = l.dataset AND m.feature_id = l.feature_id
  GROUP BY l.dataset, c.run_id, l.sample_id
),
eligible AS (
  SELECT dataset, run_id, sample_id, CASE WHEN label = 1 THEN 1 ELSE 0 END AS label, probability
  FROM scored WHERE split = 'holdout' AND probability IS NOT NULL AND label IN (-1, 0, 1)
),
pairs AS (
  SELECT p.dataset, sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END) AS wins
  FROM eligible p JOIN eligible n ON p.dataset = n.dataset AND p.label = 1 AND n.label = 0
  GROUP BY p.dataset
),
counts AS (
  SELECT dataset, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives
  FROM eligible GROUP BY dataset
)
SELECT c.dataset, c.run_id, CAST(COALESCE(k.positives, 0) AS BIGINT) AS positives,
       CAST(COALESCE(k.negatives, 0) AS BIGINT) AS negatives,
       CASE WHEN k.positives > 0 AND k.negatives > 0 THEN x.wins / (k.positives * k.negatives) END AS auc
FROM chosen c LEFT JOIN counts k USING (dataset) LEFT JOIN pairs x USING (dataset)
