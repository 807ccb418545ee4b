WITH
-- include: versions, statuses, training_runs
SELECT run_id, model_name,
    (coalesce(taken, 0) + row_number() OVER (PARTITION BY model_name ORDER BY last_event_time, run_id))
        ::VARCHAR AS model_version,
    last_event_time AS created_at
FROM training_runs
JOIN statuses USING (run_id)
ANTI JOIN model_versions USING (run_id)
LEFT JOIN (SELECT model_name, max(number) AS taken FROM versions WHERE number > 0 GROUP BY ALL)
    USING (model_name)
WHERE status = 'completed'
