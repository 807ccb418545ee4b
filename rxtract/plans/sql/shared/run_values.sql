last_writes AS (
    SELECT * FROM run_logs
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id, log_kind, log_key ORDER BY logged_at DESC, log_id DESC
    )
),
run_values AS (
    SELECT run_id,
        max(value_text) FILTER (log_kind = 'param' AND log_key = 'model') AS model,
        max(value_text) FILTER (log_kind = 'param' AND log_key = 'learning_rate') AS learning_rate,
        max(value_text) FILTER (log_kind = 'param' AND log_key = 'training_duration')
            AS training_duration,
        max(value_num) FILTER (log_kind = 'metric' AND log_key = 'precision' AND isfinite(value_num))
            AS run_precision,
        max(value_num) FILTER (log_kind = 'metric' AND log_key = 'recall' AND isfinite(value_num))
            AS run_recall
    FROM last_writes GROUP BY run_id
)
