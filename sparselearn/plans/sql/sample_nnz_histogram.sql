SELECT nnz, CAST(count(*) AS BIGINT) AS samples
FROM (SELECT sample_id, CAST(count(feature_id) AS BIGINT) AS nnz FROM feature_entries GROUP BY sample_id)
GROUP BY nnz
