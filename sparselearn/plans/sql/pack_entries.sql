SELECT sample_id, CAST(max(label) AS INTEGER) AS label,
       list_sort(COALESCE(list({'feature_id': feature_id, 'value': value}) FILTER (WHERE feature_id IS NOT NULL), [])) AS features
FROM feature_entries GROUP BY sample_id
