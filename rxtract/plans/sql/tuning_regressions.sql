WITH
-- include: scored_predictions
SELECT example_id,
    b.row_precision AS baseline_precision, b.row_recall AS baseline_recall,
    t.row_precision AS tuned_precision, t.row_recall AS tuned_recall,
    list_sort([x FOR x IN b.predicted_set IF x IN b.true_set AND x NOT IN t.predicted_set])
        AS lost_entities,
    list_sort([x FOR x IN t.predicted_set IF x NOT IN b.true_set AND x NOT IN b.predicted_set])
        AS new_false_entities
FROM scored b JOIN scored t USING (example_id)
WHERE b.endpoint_name = 'baseline_small' AND t.endpoint_name = 'tuned_small'
    AND (t.row_precision < b.row_precision OR t.row_recall < b.row_recall)
