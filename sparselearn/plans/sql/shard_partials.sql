WITH s AS (
  SELECT sample_id, max(label) AS label,
         1.0 / (1.0 + exp(-0.001 * COALESCE(sum(value) FILTER (WHERE feature_id IS NOT NULL), 0.0))) AS p
  FROM feature_entries GROUP BY sample_id
)
SELECT CAST(((sample_id % 8) + 8) % 8 AS INTEGER) AS shard_id, CAST(count(*) AS BIGINT) AS samples,
       sum(-ln(greatest(CASE WHEN label = 1 THEN p ELSE 1.0 - p END, 1e-15))) AS loss
FROM s GROUP BY 1
