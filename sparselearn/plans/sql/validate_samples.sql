SELECT sample_id,
       label IS NOT NULL AND label IN (-1, 0, 1) AND len(list_filter(COALESCE(features, []), lambda f: NOT isfinite(f.value))) = 0 AS valid,
       CASE WHEN label IS NULL THEN 'null_label'
            WHEN label NOT IN (-1, 0, 1) THEN 'bad_label'
            WHEN len(list_filter(COALESCE(features, []), lambda f: NOT isfinite(f.value))) > 0 THEN 'non_finite_value' END AS reason
FROM sparse_samples
