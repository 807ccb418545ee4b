WITH
-- include: examples, cleaned
, votes AS (
    SELECT example_id, voter_count, unnest(predicted_set) AS entity
    FROM (SELECT *, (count(*) OVER (PARTITION BY example_id))::INT AS voter_count FROM predictions)
)
SELECT example_id, entity, count(*)::INT AS vote_count, voter_count
FROM votes JOIN examples USING (example_id)
WHERE entity IN words
    AND entity NOT IN flatten([regexp_extract_all(label, '[^\t-\r ]+') FOR label IN labels])
GROUP BY ALL HAVING vote_count >= 3 AND 2 * vote_count > voter_count
