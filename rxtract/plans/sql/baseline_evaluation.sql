WITH
-- include: examples, baseline_replies, prompt
, compared AS (
    SELECT *, list_distinct([lower(x) FOR x IN coalesce(strict_items, [])]) AS predicted_set
    FROM examples LEFT JOIN baseline_replies USING (example_id) WHERE split = 'test'
),
-- include: scored
SELECT 'baseline' AS run_name,
    (SELECT model_name FROM serving_endpoints WHERE endpoint_name = 'baseline_small') AS model,
    (FROM prompt) AS prompt_text, count(*) AS example_count, count(reply_id) AS answered_count,
    avg(row_precision) AS macro_precision, avg(row_recall) AS macro_recall
FROM scored
