WITH
-- include: bracketed, literals
SELECT reply_id, literal_items AS predicted FROM literals
