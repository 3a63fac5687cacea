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
)
SELECT line_id AS sample_id, label, features FROM parsed WHERE reason IS NULL OR reason = 'label_range'
