WITH
-- include: training_runs
SELECT model_name, sum(runs)::BIGINT AS run_count, count(*) AS spelling_count,
    first(base_model ORDER BY runs DESC, base_model) AS usual_spelling
FROM (SELECT model_name, base_model, count(*) AS runs FROM training_runs GROUP BY ALL)
GROUP BY model_name
