SELECT feature_id, CAST(count(*) AS BIGINT) AS entries, CAST(count(*) FILTER (WHERE value = 0) AS BIGINT) AS zeros,
       min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value, sum(value) / count(*) AS mean_value
FROM feature_entries WHERE feature_id IS NOT NULL GROUP BY feature_id
