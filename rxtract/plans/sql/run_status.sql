WITH
-- include: statuses
SELECT run_id, status, len(kinds) AS event_count, last_event_type, last_event_time, failure_type
FROM statuses
