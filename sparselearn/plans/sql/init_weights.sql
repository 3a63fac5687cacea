SELECT DISTINCT feature_id, 0.001 AS weight FROM feature_entries WHERE feature_id IS NOT NULL
