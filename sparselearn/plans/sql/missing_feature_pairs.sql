WITH chosen AS (
  SELECT dataset, max(run_id) AS run_id FROM train_runs
  WHERE status = 'finished' AND dataset IN ('spam_urls', 'news_quality') GROUP BY dataset
), w AS (
  SELECT DISTINCT dataset, feature_id, weight FROM model_weights m JOIN chosen USING (run_id)
  WHERE iteration = (SELECT max(iteration) FROM model_weights o WHERE o.run_id = m.run_id)
), holdout AS (
  SELECT dataset, sample_id, (label = 1)::INT AS y, features FROM sparse_samples
  WHERE split = 'holdout' AND label IN (-1, 0, 1) AND dataset IN (SELECT dataset FROM w)
    AND len(list_filter(coalesce(features, []), lambda f: isnan(f.value) OR isinf(f.value))) = 0
), entries AS (
  SELECT dataset, sample_id, unnest(features, recursive := true) FROM holdout
), scored AS (
  SELECT dataset, sample_id, y, CASE WHEN z < -700 THEN 0 ELSE 1 / (1 + exp(-z)) END AS p FROM (
    SELECT h.dataset, h.sample_id, h.y, coalesce(sum(e.value * w.weight), 0) AS z
    FROM holdout h LEFT JOIN entries e USING (dataset, sample_id)
    LEFT JOIN w ON w.dataset = h.dataset AND w.feature_id = e.feature_id GROUP BY ALL
  ) WHERE NOT isnan(z)
),
held AS (
  SELECT DISTINCT dataset, sample_id, feature_id, y, p FROM entries JOIN scored USING (dataset, sample_id)
), pairs AS (
  SELECT a.dataset, a.feature_id AS feature_a, b.feature_id AS feature_b, count(*) AS samples, sum(a.y)::BIGINT AS positives,
    sum(a.p) AS expected, sqrt(sum(a.p * (1 - a.p))) AS deviation
  FROM held a JOIN held b ON a.dataset = b.dataset AND a.sample_id = b.sample_id AND a.feature_id < b.feature_id
  GROUP BY ALL
)
SELECT dataset, feature_a, feature_b, samples, positives, expected,
  CASE WHEN deviation > 0 THEN (positives - expected) / deviation END AS surprise
FROM pairs JOIN (SELECT dataset, count(*) AS total FROM scored GROUP BY dataset) USING (dataset)
WHERE samples * 100 >= total
