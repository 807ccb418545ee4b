WITH
-- include: cleaned
SELECT reply_id, endpoint_name, example_id, items AS predicted FROM cleaned WHERE status_code = 200
