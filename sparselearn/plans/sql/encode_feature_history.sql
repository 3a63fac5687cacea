WITH samples AS (
  SELECT sample_id, max(label) AS label, min(event_time) AS event_time FROM feature_entries GROUP BY sample_id
), held AS (
  SELECT DISTINCT sample_id, feature_id FROM feature_entries WHERE feature_id IS NOT NULL AND value IS NOT NULL
)
SELECT sample_id, feature_id, count(*) OVER earlier AS prior_samples,
  count(*) FILTER (label = 1) OVER earlier AS prior_positives
FROM held JOIN samples USING (sample_id)
WINDOW earlier AS (
  PARTITION BY feature_id ORDER BY event_time
  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
