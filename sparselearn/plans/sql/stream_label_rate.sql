WITH d AS (
  SELECT dataset, label, ingested_at, to_timestamp(floor(epoch(event_time) / 86400) * 86400) AS day_start
  FROM sparse_samples
)
SELECT dataset, CAST(day_start AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
       count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM d WHERE ingested_at <= day_start + INTERVAL 26 HOURS AND label IN (-1, 0, 1)
GROUP BY dataset, day_start
