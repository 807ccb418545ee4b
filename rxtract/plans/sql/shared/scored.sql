-- Scores the rows of "compared", which have a predicted_set and a true_set.
scored AS (
    SELECT *,
        len(list_intersect(predicted_set, true_set)) AS tp,
        coalesce(tp / nullif(len(predicted_set), 0), 0) AS row_precision,
        coalesce(tp / nullif(len(true_set), 0), 0) AS row_recall
    FROM compared
)
