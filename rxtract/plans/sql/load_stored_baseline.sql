SELECT 'sentence' AS column_name, count(*) AS row_count, count(*) - count(sentence) AS null_count,
    count(*) FILTER (sentence = '') AS empty_count, count(sentence) AS item_count,
    coalesce(sum(length(sentence)), 0)::BIGINT AS char_count
FROM stored_baseline
UNION ALL
SELECT 'human_annotated_entities', count(*), count(*) - count(items), count(*) FILTER (items = []),
    coalesce(sum(len(items)), 0)::BIGINT, coalesce(sum(list_sum([length(x) FOR x IN items])), 0)::BIGINT
FROM (SELECT human_annotated_entities AS items FROM stored_baseline)
UNION ALL
SELECT 'baseline_predictions_cleaned', count(*), count(*) - count(items), count(*) FILTER (items = []),
    coalesce(sum(len(items)), 0)::BIGINT, coalesce(sum(list_sum([length(x) FOR x IN items])), 0)::BIGINT
FROM (SELECT baseline_predictions_cleaned AS items FROM stored_baseline)
