SELECT DISTINCT CAST(((sample_id % 8) + 8) % 8 AS INTEGER) AS shard_id, feature_id FROM feature_entries WHERE feature_id IS NOT NULL
