SELECT DISTINCT ON (run_id, iteration, feature_id) run_id, iteration, feature_id, weight, written_at FROM model_weights
