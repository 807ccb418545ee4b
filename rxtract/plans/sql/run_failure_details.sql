SELECT run_id, event_id, event_time, event_type, detail
FROM run_events
WHERE contains(event_type, 'FAILED') OR contains(event_type, 'EXCEPTION')
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) = 1
