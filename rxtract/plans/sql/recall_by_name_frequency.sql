WITH
-- include: scored_predictions
, frequencies AS (
    SELECT name, count(*) AS frequency
    FROM (SELECT unnest(true_set) AS name FROM examples WHERE split = 'train') GROUP BY name
)
SELECT endpoint_name,
    CASE WHEN frequency > 9 THEN 'common' WHEN frequency > 0 THEN 'rare' ELSE 'unseen' END
        AS frequency_band,
    count(DISTINCT name) AS name_count, count(*) AS true_count,
    count(*) FILTER (name IN predicted_set) AS found_count, found_count / true_count AS micro_recall
FROM (SELECT *, unnest(true_set) AS name FROM scored) LEFT JOIN frequencies USING (name)
GROUP BY endpoint_name, frequency_band
