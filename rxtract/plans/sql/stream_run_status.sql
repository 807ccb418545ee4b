WITH
-- include: statuses
SELECT run_id, status, last_event_type, last_event_time FROM statuses
