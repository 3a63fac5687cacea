WITH
lines AS (
  SELECT line_id, any_value(file_path) AS file_path, any_value(line_no) AS line_no, any_value(line) AS line
  FROM svm_lines GROUP BY line_id
),
tok AS (
  SELECT *, regexp_extract_all(line, '[^ \t\r\n]+') AS t FROM lines
),
parsed AS (
  SELECT line_id, file_path, line_no, line,
    CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS label,
    list_transform(t[2:], lambda x: {'feature_id': TRY_CAST(split_part(x, ':', 1) AS BIGINT),
                                'value': TRY_CAST(split_part(x, ':', 2) AS DOUBLE)}) AS features,
    CASE
      WHEN len(t) = 0 THEN 'blank'
      WHEN NOT regexp_full_match(t[1], '[+-]?[0-9]+') OR TRY_CAST(t[1] AS INTEGER) IS NULL THEN 'bad_label'
      WHEN len(list_filter(t[2:], lambda x:
             NOT regexp_full_match(x, '[+-]?[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?(:.*)?')
             OR TRY_CAST(split_part(x, ':', 1) AS BIGINT) IS NULL
             OR COALESCE(NOT isfinite(TRY_CAST(split_part(x, ':', 2) AS DOUBLE)), true))) > 0 THEN 'bad_token'
      WHEN TRY_CAST(t[1] AS INTEGER) NOT IN (-1, 0, 1) THEN 'label_range'
    END AS reason
  FROM tok
),
samples AS (
  SELECT line_id AS sample_id,
         CAST(CASE WHEN label = -1 THEN 0 ELSE label END AS INTEGER) AS label,
         list_transform(features, lambda f: {'feature_id': f.feature_id - 1, 'value': f.value}) AS features
  FROM parsed WHERE reason IS NULL OR reason = 'label_range'
),
tutor AS (
  SELECT 'tutor_steps' AS dataset, sample_id, label, f.feature_id AS feature_id, f.value AS value
  FROM (SELECT sample_id, label, unnest(features) AS f FROM samples WHERE len(features) > 0)
  UNION ALL SELECT 'tutor_steps', sample_id, label, NULL, NULL FROM samples WHERE len(features) = 0
),
staged AS (
  SELECT dataset, sample_id, CASE WHEN label = -1 THEN 0 ELSE label END AS label, f.feature_id AS feature_id, f.value AS value
  FROM (SELECT dataset, sample_id, label, unnest(features) AS f FROM sparse_samples WHERE len(features) > 0)
  UNION ALL SELECT dataset, sample_id, CASE WHEN label = -1 THEN 0 ELSE label END, NULL, NULL
  FROM sparse_samples WHERE features IS NULL OR len(features) = 0
),
ads AS (SELECT 'ad_impressions' AS dataset, sample_id, label, feature_id, value FROM feature_entries),
every AS (SELECT * FROM tutor UNION ALL SELECT * FROM staged UNION ALL SELECT * FROM ads),
per_sample AS (SELECT dataset, sample_id, max(label) AS label FROM every GROUP BY dataset, sample_id),
s AS (SELECT dataset, count(*) AS samples, count(*) FILTER (WHERE label = 1) AS positives FROM per_sample GROUP BY dataset),
e AS (
  SELECT dataset, count(feature_id) AS entries, count(DISTINCT feature_id) AS features,
         min(feature_id) AS min_feature_id, max(feature_id) AS max_feature_id,
         min(value) FILTER (WHERE feature_id IS NOT NULL AND isfinite(value)) AS min_value,
         max(value) FILTER (WHERE feature_id IS NOT NULL AND isfinite(value)) AS max_value
  FROM every GROUP BY dataset
)
SELECT s.dataset, CAST(samples AS BIGINT) AS samples, CAST(positives AS BIGINT) AS positives,
       CAST(entries AS BIGINT) AS entries, CAST(features AS BIGINT) AS features,
       min_feature_id, max_feature_id, min_value, max_value
FROM s JOIN e USING (dataset)
