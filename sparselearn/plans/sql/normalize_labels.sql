SELECT sample_id, dataset, CAST(CASE WHEN label = -1 THEN 0 ELSE label END AS INTEGER) AS label FROM sparse_samples
