WITH
-- include: run_values
SELECT model, learning_rate, training_duration, count(*) AS run_count,
    count(DISTINCT experiment) AS experiment_count,
    avg(run_precision) AS mean_precision, avg(run_recall) AS mean_recall, avg(f1) AS mean_f1,
    max(f1) AS best_f1, first(run_id ORDER BY f1 DESC, run_id) AS best_run_id
FROM (
    SELECT *,
        if(run_precision + run_recall = 0, 0, 2 * run_precision * run_recall / (run_precision + run_recall))
            AS f1
    FROM experiment_runs JOIN run_values USING (run_id)
)
WHERE lifecycle = 'active' AND f1 IS NOT NULL AND model || learning_rate || training_duration IS NOT NULL
GROUP BY ALL
