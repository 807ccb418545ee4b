WITH
-- include: cleaned
SELECT endpoint_name, example_id, reply_id, requested_at, coalesce(items, []) AS predicted
FROM predictions
