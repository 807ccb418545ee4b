-- include: bracketed
, baseline_replies AS (
    SELECT * FROM bracketed
    WHERE is_latest AND prompt_name = 'standard' AND endpoint_name = 'baseline_small'
)
