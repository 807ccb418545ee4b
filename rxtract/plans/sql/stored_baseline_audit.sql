WITH
-- include: examples, results
SELECT result_id, example_id,
    CASE
        WHEN result_id IS NULL THEN 'not_stored'
        WHEN e.split IS NULL THEN 'no_example'
        WHEN result_id > min(result_id) OVER (PARTITION BY r.example_id) THEN 'repeated'
        WHEN r.sentence IS DISTINCT FROM e.sentence THEN 'sentence_changed'
        WHEN list_sort(r.true_set) <> list_sort(e.true_set) THEN 'truth_changed'
        ELSE 'current'
    END AS finding
FROM results r FULL JOIN (SELECT * FROM examples WHERE split = 'test') e USING (example_id)
