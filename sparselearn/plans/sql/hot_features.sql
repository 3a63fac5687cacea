WITH c AS (SELECT feature_id, count(*) AS entries FROM feature_entries WHERE feature_id IS NOT NULL GROUP BY feature_id),
r AS (SELECT *, row_number() OVER (ORDER BY entries DESC, feature_id ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, feature_id, CAST(entries AS BIGINT) AS entries,
       entries / (SELECT count(*) FROM feature_entries) AS share
FROM r WHERE rank <= 20
