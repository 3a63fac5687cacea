SELECT feature_id, CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT sample_id) AS BIGINT) AS samples,
       CAST(count(DISTINCT sample_id) FILTER (WHERE label = 1) AS BIGINT) AS positive_samples
FROM feature_entries WHERE feature_id IS NOT NULL GROUP BY feature_id
