WITH
-- include: lexicon
, sentences AS (SELECT example_id AS id, true_set, tokens FROM examples WHERE split = 'test'),
-- include: extracted
, compared AS (
    SELECT 'lexicon' AS run_name, true_set, list_distinct([lower(x) FOR x IN predicted]) AS predicted_set
    FROM extracted
    UNION ALL
    SELECT 'baseline', true_set, list_distinct([lower(x) FOR x IN tokens IF ascii(x) BETWEEN 65 AND 90])
    FROM sentences
),
-- include: scored
SELECT run_name, model_version, count(tp) AS example_count,
    avg(row_precision) AS macro_precision, avg(row_recall) AS macro_recall
FROM (VALUES ('baseline', NULL), ('lexicon', 1)) models (run_name, model_version)
LEFT JOIN scored USING (run_name)
GROUP BY ALL
