WITH
-- include: scored_predictions
, totals AS (
    SELECT endpoint_name, count(*) AS example_count,
        avg(row_precision) AS macro_precision, avg(row_recall) AS macro_recall,
        sum(tp) / greatest(sum(len(predicted_set)), 1) AS micro_precision,
        sum(tp) / greatest(sum(len(true_set)), 1) AS micro_recall,
        avg((list_sort(predicted_set) = list_sort(true_set))::INT) AS exact_match_share
    FROM scored GROUP BY endpoint_name
)
SELECT endpoint_name, model_kind, coalesce(example_count, 0) AS example_count,
    macro_precision, macro_recall, micro_precision, micro_recall, exact_match_share
FROM serving_endpoints LEFT JOIN totals USING (endpoint_name)
