WITH
-- include: examples, bracketed, literals, lenient
, compared AS (
    SELECT *, list_distinct([lower(coalesce(x, 'none')) FOR x IN coalesce(items, [])]) AS predicted_set
    FROM (
        SELECT endpoint_name, true_set,
            unnest(['strict', 'tolerant', 'literal', 'json']) AS cleaner,
            unnest([strict_items, tolerant_items, literal_items, json_items]) AS items
        FROM lenient
        JOIN (SELECT reply_id, literal_items FROM literals) USING (reply_id)
        JOIN examples USING (example_id)
        WHERE is_latest AND prompt_name = 'standard' AND split = 'test'
    )
),
-- include: scored
SELECT endpoint_name, cleaner, count(*) AS example_count,
    count(*) FILTER (coalesce(len(items), 0) = 0) AS empty_count,
    avg(row_precision) AS macro_precision, avg(row_recall) AS macro_recall
FROM scored GROUP BY ALL
