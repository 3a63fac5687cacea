SELECT dataset, label, CAST(count(*) AS BIGINT) AS samples, COALESCE(label IN (-1, 0, 1), false) AS trainable
FROM sparse_samples GROUP BY dataset, label
