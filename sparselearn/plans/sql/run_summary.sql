WITH
clean AS (
  SELECT run_id, CAST(iteration AS INTEGER) AS iteration,
         arg_max(step_size, logged_at) AS step_size, arg_max(loss, logged_at) AS loss,
         max(logged_at) AS logged_at, CAST(count(DISTINCT logged_at) AS BIGINT) AS times_logged
  FROM loss_log GROUP BY run_id, iteration
),
prog AS (
  SELECT run_id, count(*) AS iterations_logged, max(loss) FILTER (WHERE iteration = 0) AS first_loss,
         arg_max(loss, iteration) AS last_loss, count(*) FILTER (WHERE (CAST(loss AS VARCHAR) LIKE '%nan')) AS nan_losses
  FROM clean GROUP BY run_id
),
ck AS (SELECT run_id, max(iteration) AS last_checkpoint FROM model_weights GROUP BY run_id)
SELECT t.run_id, t.dataset, t.status, CAST(t.num_iterations AS INTEGER) AS num_iterations,
       CAST(COALESCE(p.iterations_logged, 0) AS BIGINT) AS iterations_logged, p.first_loss, p.last_loss,
       CAST(ck.last_checkpoint AS INTEGER) AS last_checkpoint,
       COALESCE(p.iterations_logged, 0) = t.num_iterations AND COALESCE(p.nan_losses, 0) = 0 AS complete
FROM train_runs t LEFT JOIN prog p USING (run_id) LEFT JOIN ck USING (run_id)
