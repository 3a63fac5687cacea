SELECT feature_id, list_sort(list(DISTINCT CAST(((sample_id % 8) + 8) % 8 AS INTEGER))) AS shard_ids
FROM feature_entries WHERE feature_id IS NOT NULL GROUP BY feature_id
