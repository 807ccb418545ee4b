statuses AS (
    SELECT *,
        [kind FOR kind IN kinds IF kind LIKE '%FAILED%' OR kind LIKE '%EXCEPTION%'][1] AS failure_type,
        kinds[-1] AS last_event_type,
        CASE
            WHEN failure_type IS NOT NULL THEN 'failed'
            WHEN last_event_type = 'COMPLETED' THEN 'completed'
            ELSE 'waiting'
        END AS status
    FROM (
        SELECT run_id, list(event_type ORDER BY event_time, event_id) AS kinds,
            max(event_time) AS last_event_time
        FROM (SELECT DISTINCT * FROM run_events) GROUP BY run_id
    )
)
