SELECT sample_id, feature_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       sum(value) AS value_sum
FROM feature_entries WHERE feature_id IS NOT NULL GROUP BY sample_id, feature_id HAVING count(*) >= 2
