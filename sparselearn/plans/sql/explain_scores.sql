WITH chosen AS (
  SELECT dataset, max(run_id) AS run_id FROM train_runs
  WHERE status = 'finished' AND dataset IN ('spam_urls', 'news_quality') GROUP BY dataset
), w AS (
  SELECT DISTINCT dataset, feature_id, weight FROM model_weights m JOIN chosen USING (run_id)
  WHERE iteration = (SELECT max(iteration) FROM model_weights o WHERE o.run_id = m.run_id)
), sums AS (
  SELECT dataset, sample_id, feature_id, sum(value) AS value FROM (
    SELECT dataset, sample_id, unnest(features, recursive := true) FROM sparse_samples
    WHERE split = 'holdout' AND len(list_filter(features, lambda f: isnan(f.value) OR isinf(f.value))) = 0
  ) GROUP BY ALL
), moved AS (
  SELECT dataset, sample_id, feature_id, weight * value AS contribution,
    bool_or(isnan(weight)) OVER (PARTITION BY sample_id) AS spoilt
  FROM sums JOIN w USING (dataset, feature_id)
)
SELECT sample_id,
  row_number() OVER (PARTITION BY sample_id ORDER BY abs(contribution) DESC, feature_id)::INT AS rank,
  feature_id, contribution
FROM moved WHERE NOT spoilt
QUALIFY rank <= 5
