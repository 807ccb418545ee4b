WITH
-- include: examples, cleaned
, compared AS (
    SELECT *, status_code = 200 AS answered FROM cleaned JOIN examples USING (example_id)
    WHERE prompt_name = 'standard' AND split = 'test'
),
-- include: scored
SELECT endpoint_name, make_timestamp(epoch_us(requested_at))::DATE AS request_day,
    count(*) AS call_count, count(*) FILTER (answered) AS scored_count,
    count(*) FILTER (answered AND predicted_set = []) AS empty_count,
    avg(row_precision) FILTER (answered) AS macro_precision,
    avg(row_recall) FILTER (answered) AS macro_recall
FROM scored GROUP BY ALL
