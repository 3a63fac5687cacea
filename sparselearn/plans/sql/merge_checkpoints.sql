WITH d AS (SELECT DISTINCT ON (run_id, iteration, feature_id) run_id, iteration, feature_id, weight FROM model_weights)
SELECT run_id, feature_id, arg_max(weight, iteration) AS weight, CAST(max(iteration) AS INTEGER) AS iteration
FROM d GROUP BY run_id, feature_id
