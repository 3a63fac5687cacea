SELECT sample_id, dataset, event_time, ingested_at,
       CAST(floor(epoch(ingested_at) - epoch(event_time)) AS BIGINT) AS delay_seconds
FROM sparse_samples
WHERE ingested_at > to_timestamp(floor(epoch(event_time) / 3600) * 3600) + INTERVAL 3 HOURS
