WITH
-- include: bracketed, lenient
SELECT reply_id, tolerant_items AS predicted FROM lenient
