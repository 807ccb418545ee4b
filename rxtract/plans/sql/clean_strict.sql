WITH
-- include: bracketed
SELECT reply_id, strict_items AS predicted FROM bracketed
