WITH
-- include: run_values
, runs AS (
    SELECT * FROM experiment_runs JOIN run_values USING (run_id)
    WHERE lifecycle = 'active' AND run_precision IS NOT NULL AND run_recall IS NOT NULL
),
baselines AS (
    SELECT * FROM runs WHERE run_name = 'baseline'
    QUALIFY 1 = row_number() OVER (PARTITION BY experiment ORDER BY started_at DESC, run_id DESC)
)
SELECT experiment, r.run_id, r.run_name, r.run_precision, r.run_recall, b.run_id AS baseline_run_id,
    r.run_precision - b.run_precision AS precision_gain, r.run_recall - b.run_recall AS recall_gain,
    printf('%.2f', r.run_precision) AS precision_label, printf('%.2f', r.run_recall) AS recall_label
FROM runs r LEFT JOIN baselines b USING (experiment)
