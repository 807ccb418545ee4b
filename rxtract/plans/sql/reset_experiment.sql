SELECT run_id, experiment, run_name, state AS lifecycle,
    count(DISTINCT log_id) FILTER (state = 'active') AS visible_log_count
FROM (
    SELECT *, if(experiment = '/shared/baseline-comparison', 'deleted', lifecycle) AS state
    FROM experiment_runs
)
LEFT JOIN run_logs USING (run_id)
GROUP BY ALL
