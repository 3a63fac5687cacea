WITH
clean AS (
  SELECT run_id, CAST(iteration AS INTEGER) AS iteration,
         arg_max(step_size, logged_at) AS step_size, arg_max(loss, logged_at) AS loss,
         max(logged_at) AS logged_at, CAST(count(DISTINCT logged_at) AS BIGINT) AS times_logged
  FROM loss_log GROUP BY run_id, iteration
)
SELECT * FROM clean
