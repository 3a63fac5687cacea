WITH counts AS (SELECT feature_id, count(value) AS n FROM feature_entries WHERE feature_id IS NOT NULL GROUP BY feature_id),
w0 AS (SELECT feature_id, n, 0.001 AS weight FROM counts),
m0 AS (
  SELECT e.sample_id, max(e.label) AS label, 1.0 / (1.0 + exp(-COALESCE(sum(e.value * w.weight), 0.0))) AS p
  FROM feature_entries e LEFT JOIN w0 w ON e.feature_id = w.feature_id GROUP BY e.sample_id
),
l0 AS (SELECT 0 AS iteration, sum(-ln(greatest(CASE WHEN label = 1 THEN p ELSE 1.0 - p END, 1e-15))) AS loss FROM m0),
g0 AS (
  SELECT e.feature_id, sum((e.label - m.p) * e.value) AS g
  FROM feature_entries e JOIN m0 m USING (sample_id) WHERE e.feature_id IS NOT NULL GROUP BY e.feature_id
),
w1 AS (
  SELECT w.feature_id, w.n, w.weight + 1e-05 * (COALESCE(g.g, 0.0) - 0.01 * w.n * w.weight) AS weight
  FROM w0 w LEFT JOIN g0 g USING (feature_id)
),
m1 AS (
  SELECT e.sample_id, max(e.label) AS label, 1.0 / (1.0 + exp(-COALESCE(sum(e.value * w.weight), 0.0))) AS p
  FROM feature_entries e LEFT JOIN w1 w ON e.feature_id = w.feature_id GROUP BY e.sample_id
),
l1 AS (SELECT 1 AS iteration, sum(-ln(greatest(CASE WHEN label = 1 THEN p ELSE 1.0 - p END, 1e-15))) AS loss FROM m1),
g1 AS (
  SELECT e.feature_id, sum((e.label - m.p) * e.value) AS g
  FROM feature_entries e JOIN m1 m USING (sample_id) WHERE e.feature_id IS NOT NULL GROUP BY e.feature_id
),
w2 AS (
  SELECT w.feature_id, w.n, w.weight + 9.5e-06 * (COALESCE(g.g, 0.0) - 0.01 * w.n * w.weight) AS weight
  FROM w1 w LEFT JOIN g1 g USING (feature_id)
),
m2 AS (
  SELECT e.sample_id, max(e.label) AS label, 1.0 / (1.0 + exp(-COALESCE(sum(e.value * w.weight), 0.0))) AS p
  FROM feature_entries e LEFT JOIN w2 w ON e.feature_id = w.feature_id GROUP BY e.sample_id
),
l2 AS (SELECT 2 AS iteration, sum(-ln(greatest(CASE WHEN label = 1 THEN p ELSE 1.0 - p END, 1e-15))) AS loss FROM m2),
g2 AS (
  SELECT e.feature_id, sum((e.label - m.p) * e.value) AS g
  FROM feature_entries e JOIN m2 m USING (sample_id) WHERE e.feature_id IS NOT NULL GROUP BY e.feature_id
),
w3 AS (
  SELECT w.feature_id, w.n, w.weight + 9.025e-06 * (COALESCE(g.g, 0.0) - 0.01 * w.n * w.weight) AS weight
  FROM w2 w LEFT JOIN g2 g USING (feature_id)
),
m3 AS (
  SELECT e.sample_id, max(e.label) AS label, 1.0 / (1.0 + exp(-COALESCE(sum(e.value * w.weight), 0.0))) AS p
  FROM feature_entries e LEFT JOIN w3 w ON e.feature_id = w.feature_id GROUP BY e.sample_id
),
l3 AS (SELECT 3 AS iteration, sum(-ln(greatest(CASE WHEN label = 1 THEN p ELSE 1.0 - p END, 1e-15))) AS loss FROM m3),
g3 AS (
  SELECT e.feature_id, sum((e.label - m.p) * e.value) AS g
  FROM feature_entries e JOIN m3 m USING (sample_id) WHERE e.feature_id IS NOT NULL GROUP BY e.feature_id
),
w4 AS (
  SELECT w.feature_id, w.n, w.weight + 8.573749999999999e-06 * (COALESCE(g.g, 0.0) - 0.01 * w.n * w.weight) AS weight
  FROM w3 w LEFT JOIN g3 g USING (feature_id)
),
m4 AS (
  SELECT e.sample_id, max(e.label) AS label, 1.0 / (1.0 + exp(-COALESCE(sum(e.value * w.weight), 0.0))) AS p
  FROM feature_entries e LEFT JOIN w4 w ON e.feature_id = w.feature_id GROUP BY e.sample_id
),
l4 AS (SELECT 4 AS iteration, sum(-ln(greatest(CASE WHEN label = 1 THEN p ELSE 1.0 - p END, 1e-15))) AS loss FROM m4)
SELECT CAST(iteration AS INTEGER) AS iteration, 1e-05 AS step_size, loss FROM l0
UNION ALL
SELECT CAST(iteration AS INTEGER) AS iteration, 9.5e-06 AS step_size, loss FROM l1
UNION ALL
SELECT CAST(iteration AS INTEGER) AS iteration, 9.025e-06 AS step_size, loss FROM l2
UNION ALL
SELECT CAST(iteration AS INTEGER) AS iteration, 8.573749999999999e-06 AS step_size, loss FROM l3
UNION ALL
SELECT CAST(iteration AS INTEGER) AS iteration, 8.1450625e-06 AS step_size, loss FROM l4
