WITH
-- include: results
SELECT result_id, entity, entity IN predicted_set AS in_prediction, entity IN true_set AS in_truth
FROM (SELECT *, unnest(list_distinct(predicted_set || true_set)) AS entity FROM results)
