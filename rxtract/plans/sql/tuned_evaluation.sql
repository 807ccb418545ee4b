WITH
-- include: results, tuned_replies
, compared AS (
    SELECT 'baseline' AS run_name, true_set, predicted_set FROM results
    UNION ALL
    SELECT 'finetuned', true_set,
        list_distinct([lower(coalesce(x, 'none')) FOR x IN coalesce(literal_items, [])])
    FROM results LEFT JOIN tuned_replies USING (example_id)
),
-- include: scored
, runs AS (
    SELECT run_name, count(tp) AS row_count,
        avg(row_precision) AS macro_precision, avg(row_recall) AS macro_recall
    FROM (SELECT unnest(['baseline', 'finetuned']) AS run_name) LEFT JOIN scored USING (run_name)
    GROUP BY run_name
)
SELECT *,
    macro_precision - (SELECT macro_precision FROM runs WHERE run_name = 'baseline') AS precision_gain,
    macro_recall - (SELECT macro_recall FROM runs WHERE run_name = 'baseline') AS recall_gain
FROM runs
