WITH
-- include: examples, baseline_replies
SELECT 'stored' AS origin, * EXCLUDE (result_id) FROM stored_baseline
UNION ALL
SELECT 'appended', example_id, sentence, texts, strict_items
FROM examples JOIN baseline_replies USING (example_id) ANTI JOIN stored_baseline USING (example_id)
WHERE split = 'test'
