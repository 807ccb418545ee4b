WITH
-- include: examples, cleaned
, located AS (
    SELECT endpoint_name,
        [lower(x) FOR x IN coalesce(items, []) IF x <> ''] AS lowered,
        list_filter(lowered, lambda x, place: list_position(lowered, x) = place) AS kept,
        [strpos(lower(sentence), x) FOR x IN kept IF contains(lower(sentence), x)] AS places
    FROM predictions JOIN examples USING (example_id) WHERE sentence IS NOT NULL
)
SELECT endpoint_name, count(*) AS prediction_count, sum(len(kept))::BIGINT AS item_count,
    sum(len(kept) - len(places))::BIGINT AS absent_count,
    count(*) FILTER (len(places) > 1) AS checked_count,
    count(*) FILTER (len(places) > 1 AND places = list_sort(places)) AS ordered_count,
    ordered_count / nullif(checked_count, 0) AS ordered_share
FROM located GROUP BY endpoint_name
