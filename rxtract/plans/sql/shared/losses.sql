losses AS (
    SELECT run_id, log_key, step, if(isfinite(value_num), value_num, NULL) AS loss
    FROM run_logs
    WHERE log_kind = 'metric' AND log_key IN ('train_loss', 'eval_loss') AND step IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, log_key, step ORDER BY logged_at DESC, log_id DESC
    )
)
