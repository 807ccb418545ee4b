calls AS (SELECT DISTINCT * FROM model_replies)
