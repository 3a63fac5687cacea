WITH w AS (
  SELECT DISTINCT run_id, iteration, feature_id, weight FROM model_weights m
  WHERE iteration = (SELECT max(iteration) FROM model_weights o WHERE o.run_id = m.run_id)
), models AS (
  SELECT run_id, iteration, dataset FROM w JOIN train_runs USING (run_id)
  WHERE dataset IN ('spam_urls', 'news_quality') AND status = 'finished'
  GROUP BY ALL HAVING count(*) FILTER (isnan(weight) OR isinf(weight)) = 0
), holdout AS (
  SELECT dataset, sample_id, CASE WHEN label = 1 THEN 1 ELSE 0 END AS y, features FROM sparse_samples
  WHERE split = 'holdout' AND label IN (-1, 0, 1)
    AND len(list_filter(coalesce(features, []), lambda f: f.value IS NULL OR isnan(f.value) OR isinf(f.value))) = 0
), margins AS (
  SELECT m.run_id, m.iteration, h.dataset, h.sample_id, h.y, coalesce(sum(e.value * w.weight), 0) AS z
  FROM models m JOIN holdout h USING (dataset)
  LEFT JOIN (SELECT dataset, sample_id, unnest(features, recursive := true) FROM holdout) e
    ON e.dataset = h.dataset AND e.sample_id = h.sample_id
  LEFT JOIN w ON w.run_id = m.run_id AND w.iteration = m.iteration AND w.feature_id = e.feature_id
  GROUP BY ALL
), p AS (
  SELECT *, CASE WHEN isnan(z) THEN z WHEN z < -700 THEN 0 ELSE 1 / (1 + exp(-z)) END AS p FROM margins
), losses AS (
  SELECT run_id, iteration, dataset, count(*) AS samples,
    sum(-ln(CASE WHEN isnan(p) THEN p ELSE greatest(CASE WHEN y = 1 THEN p ELSE 1 - p END, 1e-15) END)) AS loss
  FROM p GROUP BY ALL
)
SELECT l.dataset, w.feature_id, w.run_id, w.weight
FROM (SELECT * FROM losses QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY loss, run_id DESC) = 1) l
JOIN w USING (run_id)
