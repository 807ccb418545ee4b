SELECT 'train_data' AS table_name, count(*) AS row_count,
    coalesce(sum(len(spans)), 0)::BIGINT AS entity_count, 1 AS times_written
FROM annotated_sentences WHERE split = 'train'
UNION ALL
SELECT 'eval_data', count(*), coalesce(sum(len(spans)), 0)::BIGINT, 1
FROM annotated_sentences WHERE split = 'test'
UNION ALL
SELECT 'baseline_eval_results', count(*), coalesce(sum(len(human_annotated_entities)), 0)::BIGINT, 2
FROM stored_baseline
