WITH
-- include: tuned_replies
SELECT result_id, sentence, human_annotated_entities, baseline_predictions_cleaned,
    if(reply_id IS NULL, [], literal_items) AS finetuned_predictions_cleaned
FROM stored_baseline LEFT JOIN tuned_replies USING (example_id)
