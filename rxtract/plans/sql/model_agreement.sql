WITH
-- include: cleaned
SELECT endpoint_a, endpoint_b, count(*) AS shared_count,
    count(*) FILTER (list_sort(x) = list_sort(y)) AS equal_count,
    avg(if(x || y = [], 1, len(list_intersect(x, y)) / len(list_distinct(x || y)))) AS mean_overlap
FROM (SELECT example_id, endpoint_name AS endpoint_a, predicted_set AS x FROM predictions)
JOIN (SELECT example_id, endpoint_name AS endpoint_b, predicted_set AS y FROM predictions)
    USING (example_id)
WHERE endpoint_a < endpoint_b
GROUP BY ALL
