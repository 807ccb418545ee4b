WITH
-- include: results
SELECT entity,
    count(*) FILTER (entity IN predicted_set AND entity IN true_set) AS tp,
    count(*) FILTER (entity NOT IN true_set) AS fp,
    count(*) FILTER (entity NOT IN predicted_set) AS fn,
    tp / greatest(tp + fp, 1) AS entity_precision,
    tp / greatest(tp + fn, 1) AS entity_recall
FROM (SELECT *, unnest(list_distinct(predicted_set || true_set)) AS entity FROM results)
GROUP BY entity
