WITH ri AS (SELECT run_id, max(iteration) AS iteration FROM model_weights GROUP BY run_id),
d AS (
  SELECT DISTINCT ON (w.run_id, w.feature_id) w.run_id, w.feature_id, w.weight
  FROM model_weights w JOIN ri ON w.run_id = ri.run_id AND w.iteration = ri.iteration WHERE NOT (CAST(w.weight AS VARCHAR) LIKE '%nan')
),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY abs(weight) DESC, feature_id ASC) AS rank FROM d)
SELECT run_id, CAST(rank AS INTEGER) AS rank, feature_id, weight FROM r WHERE rank <= 10
