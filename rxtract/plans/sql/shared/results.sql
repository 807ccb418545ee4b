results AS (
    SELECT *,
        list_distinct([lower(coalesce(x, 'none')) FOR x IN coalesce(baseline_predictions_cleaned, [])])
            AS predicted_set,
        list_distinct([lower(coalesce(x, 'none')) FOR x IN coalesce(human_annotated_entities, [])])
            AS true_set
    FROM stored_baseline
)
