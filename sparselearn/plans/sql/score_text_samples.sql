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
chosen AS (SELECT max(run_id) AS run_id FROM train_runs WHERE dataset = 'tutor_steps' AND status = 'finished'),
ri AS (SELECT w.run_id, max(w.iteration) AS iteration FROM model_weights w JOIN chosen USING (run_id) GROUP BY w.run_id),
model AS (
  SELECT DISTINCT ON (w.feature_id) w.feature_id, w.weight
  FROM model_weights w JOIN ri ON w.run_id = ri.run_id AND w.iteration = ri.iteration
),
long AS (
  SELECT sample_id, label, f.feature_id AS feature_id, f.value AS value
  FROM (SELECT sample_id, label, unnest(features) AS f FROM samples WHERE len(features) > 0)
  UNION ALL SELECT sample_id, label, NULL, NULL FROM samples WHERE len(features) = 0
)
SELECT l.sample_id, CAST(max(l.label) AS INTEGER) AS label,
       1.0 / (1.0 + exp(-COALESCE(sum(l.value * m.weight), 0.0))) AS probability
FROM long l LEFT JOIN model m USING (feature_id)
WHERE EXISTS (SELECT 1 FROM chosen WHERE run_id IS NOT NULL)
GROUP BY l.sample_id
