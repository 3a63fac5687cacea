WITH
p AS (
  SELECT sample_id, 1.0 / (1.0 + exp(-COALESCE(sum(value * 0.001), 0.0))) AS p
  FROM feature_entries WHERE feature_id IS NOT NULL GROUP BY sample_id
),
g AS (
  SELECT e.sample_id, e.feature_id, e.value, e.label - p.p AS residual,
         (e.label - p.p) * e.value - 0.01 * 0.001 AS gradient,
         1e-5 * ((e.label - p.p) * e.value - 0.01 * 0.001) AS delta
  FROM feature_entries e JOIN p USING (sample_id) WHERE e.feature_id IS NOT NULL
),
u AS (SELECT feature_id, sum(delta) AS delta FROM g GROUP BY feature_id)
SELECT w.feature_id, 0.001 + COALESCE(u.delta, 0.0) AS weight
FROM (SELECT DISTINCT feature_id FROM feature_entries WHERE feature_id IS NOT NULL) w
LEFT JOIN u USING (feature_id)
