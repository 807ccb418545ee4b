-- include: bracketed, literals
, tuned_replies AS (
    SELECT * FROM literals
    WHERE is_latest AND prompt_name = 'standard' AND endpoint_name = 'tuned_small'
)
