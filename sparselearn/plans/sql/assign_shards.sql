SELECT DISTINCT sample_id, CAST(((sample_id % 8) + 8) % 8 AS INTEGER) AS shard_id FROM feature_entries
