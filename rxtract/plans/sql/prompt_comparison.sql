WITH
-- include: examples, cleaned
, compared AS (
    SELECT * FROM cleaned JOIN examples USING (example_id)
    WHERE is_latest AND model_kind = 'baseline' AND split = 'test'
),
-- include: scored
SELECT endpoint_name, other.prompt_name, count(*) AS pair_count,
    avg(other.row_precision) AS macro_precision, avg(other.row_recall) AS macro_recall,
    avg(usual.row_precision) AS standard_precision, avg(usual.row_recall) AS standard_recall
FROM scored other JOIN scored usual USING (endpoint_name, example_id)
WHERE other.prompt_name <> 'standard' AND usual.prompt_name = 'standard'
GROUP BY ALL
