SELECT sample_id, label, new_id AS feature_id, value
FROM feature_entries LEFT JOIN (
  SELECT feature_id, row_number() OVER (ORDER BY feature_id) - 1 AS new_id
  FROM (SELECT DISTINCT feature_id FROM feature_entries WHERE feature_id IS NOT NULL)
) USING (feature_id)
