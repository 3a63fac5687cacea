WITH e AS (
  SELECT 'ad_impressions' AS dataset, feature_id FROM feature_entries WHERE feature_id IS NOT NULL
  UNION ALL
  SELECT dataset, f.feature_id FROM (SELECT dataset, unnest(features) AS f FROM sparse_samples WHERE len(features) > 0)
),
runs AS (SELECT run_id, dataset, num_features FROM train_runs WHERE dataset IN ('ad_impressions', 'spam_urls', 'news_quality'))
SELECT r.run_id, CAST(count(e.feature_id) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE e.feature_id >= r.num_features OR e.feature_id < 0) AS BIGINT) AS beyond_entries,
       CAST(count(DISTINCT e.feature_id) FILTER (WHERE e.feature_id >= r.num_features OR e.feature_id < 0) AS BIGINT) AS beyond_features
FROM runs r LEFT JOIN e USING (dataset) GROUP BY r.run_id
