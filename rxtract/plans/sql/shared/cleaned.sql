-- include: bracketed, literals
, cleaned AS (
    SELECT *,
        if(model_kind = 'baseline', strict_items, literal_items) AS items,
        list_distinct([lower(coalesce(x, 'none')) FOR x IN coalesce(items, [])]) AS predicted_set
    FROM literals JOIN serving_endpoints USING (endpoint_name)
),
predictions AS (
    SELECT * FROM cleaned WHERE is_latest AND prompt_name = 'standard' AND example_id IS NOT NULL
)
