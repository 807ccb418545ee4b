WITH
-- include: bracketed, lenient
SELECT reply_id, json_items AS predicted FROM lenient
