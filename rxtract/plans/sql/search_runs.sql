WITH
-- include: run_values
SELECT run_id, experiment, run_name, started_at, model, run_precision, run_recall
FROM experiment_runs LEFT JOIN run_values USING (run_id) WHERE lifecycle = 'active'
