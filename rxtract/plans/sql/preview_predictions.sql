WITH
-- include: examples, baseline_replies
SELECT (row_number() OVER (ORDER BY example_id))::INT AS row_no, example_id, sentence,
    texts AS human_annotated_entities, reply
FROM examples LEFT JOIN baseline_replies USING (example_id)
WHERE split = 'test' ORDER BY example_id LIMIT 20
