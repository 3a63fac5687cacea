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
sums AS (
  SELECT dataset, score, n, c, row_number() OVER up AS i, sum(n) OVER up AS total, sum(c) OVER up AS positives
  FROM (SELECT dataset, round(p, 6) AS score, count(*) AS n, sum(y) AS c FROM scored GROUP BY ALL)
  WINDOW up AS (PARTITION BY dataset ORDER BY score)
), shares AS (
  SELECT a.dataset, a.i AS first, b.i AS i,
    min((b.positives - a.positives + a.c) / (b.total - a.total + a.n)) OVER (PARTITION BY a.dataset, a.i ORDER BY b.i DESC) AS least
  FROM sums a JOIN sums b ON a.dataset = b.dataset AND a.i <= b.i
), fitted AS (
  SELECT dataset, i, max(least) AS calibrated FROM shares GROUP BY ALL
)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY calibrated)::INT AS step, min(score) AS min_score,
  max(score) AS max_score, sum(n)::BIGINT AS samples, sum(c)::BIGINT AS positives, calibrated
FROM fitted JOIN sums USING (dataset, i) GROUP BY dataset, calibrated
