SELECT sample_id, dataset, CAST(len(list_filter(COALESCE(features, []), lambda f: NOT isfinite(f.value))) AS BIGINT) AS bad_entries, CAST(COALESCE(len(features), 0) AS BIGINT) AS entries
FROM sparse_samples WHERE len(list_filter(COALESCE(features, []), lambda f: NOT isfinite(f.value))) > 0
