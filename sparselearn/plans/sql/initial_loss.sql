WITH staged AS (
  SELECT dataset, sample_id,
         CASE WHEN label IN (-1, 0) THEN 0 ELSE 1 END AS label,
         COALESCE(list_sum(list_transform(features, lambda f: f.value)), 0.0) AS value_sum
  FROM sparse_samples
  WHERE label IN (-1, 0, 1)
    AND len(list_filter(COALESCE(features, []), lambda f: NOT isfinite(f.value) OR f.value IS NULL)) = 0
),
ads AS (
  SELECT 'ad_impressions' AS dataset, sample_id, max(label) AS label,
         COALESCE(sum(value) FILTER (WHERE feature_id IS NOT NULL), 0.0) AS value_sum
  FROM feature_entries GROUP BY sample_id
),
every AS (SELECT * FROM staged UNION ALL SELECT * FROM ads),
p AS (SELECT dataset, label, 1.0 / (1.0 + exp(-0.001 * value_sum)) AS p FROM every)
SELECT dataset, CAST(count(*) AS BIGINT) AS samples,
       sum(-ln(greatest(CASE WHEN label = 1 THEN p ELSE 1.0 - p END, 1e-15))) AS loss
FROM p GROUP BY dataset
