WITH per AS (SELECT CAST(((sample_id % 8) + 8) % 8 AS INTEGER) AS shard_id, sample_id, count(feature_id) AS nnz, max(label) AS label FROM feature_entries GROUP BY 1, 2)
SELECT shard_id, CAST(count(*) AS BIGINT) AS samples, CAST(count(*) FILTER (WHERE nnz = 0) AS BIGINT) AS label_only,
       CAST(sum(nnz) AS BIGINT) AS entries,
       CAST((SELECT count(DISTINCT feature_id) FROM feature_entries e WHERE CAST(((e.sample_id % 8) + 8) % 8 AS INTEGER) = per.shard_id) AS BIGINT) AS features,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives
FROM per GROUP BY shard_id
