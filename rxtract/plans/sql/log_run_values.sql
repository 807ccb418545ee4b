SELECT run_id, log_kind, log_key, step, value_num, value_text, logged_at,
    count(DISTINCT log_id) OVER (PARTITION BY run_id, log_kind, log_key) AS write_count
FROM run_logs
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_id, log_kind, log_key ORDER BY logged_at DESC, log_id DESC
)
