SELECT sample_id, label, f.feature_id AS feature_id, f.value AS value
FROM (SELECT sample_id, label, unnest(features) AS f FROM sparse_samples WHERE len(features) > 0)
UNION ALL
SELECT sample_id, label, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE)
FROM sparse_samples WHERE features IS NULL OR len(features) = 0
