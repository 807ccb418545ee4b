WITH
-- include: scored_predictions
, by_length AS (
    SELECT *, coalesce(length(sentence), 0) AS chars,
        unnest(['all', CASE WHEN chars < 100 THEN 'short' WHEN chars < 250 THEN 'medium' ELSE 'long' END])
            AS length_band
    FROM scored
)
SELECT endpoint_name, length_band, entity_band, count(*) AS example_count,
    avg(row_precision) AS macro_precision, avg(row_recall) AS macro_recall
FROM (
    SELECT *, unnest(['all', if(len(true_set) < 4, len(true_set)::VARCHAR, '4+')]) AS entity_band
    FROM by_length
)
GROUP BY ALL
