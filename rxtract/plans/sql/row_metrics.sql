WITH
-- include: scored_results
SELECT result_id, tp::INT AS tp, (len(predicted_set) - tp)::INT AS fp, (len(true_set) - tp)::INT AS fn,
    row_precision, row_recall
FROM scored
