WITH
p AS (
  SELECT sample_id, 1.0 / (1.0 + exp(-COALESCE(sum(value * 0.001), 0.0))) AS p
  FROM feature_entries WHERE feature_id IS NOT NULL GROUP BY sample_id
),
u AS (
  SELECT e.feature_id, sum(1e-5 * ((e.label - p.p) * e.value - 0.01 * 0.001)) AS delta
  FROM feature_entries e JOIN p USING (sample_id) WHERE e.feature_id IS NOT NULL GROUP BY e.feature_id
),
v AS (
  SELECT DISTINCT CAST(((sample_id % 8) + 8) % 8 AS INTEGER) AS shard_id, feature_id
  FROM feature_entries WHERE feature_id IS NOT NULL
)
SELECT v.shard_id, v.feature_id - v.feature_id % 65536 AS first_feature_id,
  list_sort(list({'feature_id': v.feature_id, 'delta': u.delta})) AS deltas
FROM v JOIN u USING (feature_id) GROUP BY ALL
