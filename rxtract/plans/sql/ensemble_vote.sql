WITH
-- include: examples, cleaned
, ballots AS (
    SELECT example_id, count(*) AS voters, flatten(list(predicted_set)) AS votes
    FROM predictions GROUP BY example_id
),
compared AS (
    SELECT *,
        coalesce([x FOR x IN list_distinct(votes) IF 2 * len([1 FOR y IN votes IF y = x]) > voters], [])
            AS predicted_set
    FROM examples LEFT JOIN ballots USING (example_id) WHERE split = 'test'
),
-- include: scored
SELECT example_id, coalesce(voters, 0)::INT AS voter_count, list_sort(predicted_set) AS voted_entities,
    row_precision, row_recall
FROM scored
