WITH samples AS (
  SELECT o_orderkey AS sample_id, o_custkey,
    (count(*) OVER (PARTITION BY o_custkey ORDER BY o_orderdate
      RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 90 DAY FOLLOWING) > 0)::INT AS label,
    count(*) OVER (PARTITION BY o_custkey ORDER BY o_orderdate
      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS past_orders
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
  QUALIFY o_orderdate <= (SELECT max(o_orderdate) FROM orders) - INTERVAL 90 DAY
), bought AS (
  SELECT sample_id, label, l_partkey, p_brand, p_type, l_quantity
  FROM samples JOIN lineitem ON l_orderkey = sample_id LEFT JOIN part ON p_partkey = l_partkey
  WHERE l_partkey IS NOT NULL AND isfinite(l_quantity)
), features AS (
  SELECT sample_id, label, 'past_orders' AS feature, past_orders::DOUBLE AS value FROM samples
  UNION ALL SELECT sample_id, label, 'segment=' || c_mktsegment, 1 FROM samples JOIN customer ON c_custkey = o_custkey
  UNION ALL SELECT sample_id, label, 'part=' || l_partkey, sum(l_quantity) FROM bought GROUP BY ALL
  UNION ALL SELECT sample_id, label, 'brand=' || p_brand, sum(l_quantity) FROM bought GROUP BY ALL
  UNION ALL SELECT sample_id, label, 'type=' || p_type, sum(l_quantity) FROM bought GROUP BY ALL
)
SELECT * FROM features WHERE feature IS NOT NULL
