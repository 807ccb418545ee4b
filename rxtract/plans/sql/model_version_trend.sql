WITH
-- include: versions, run_values
SELECT *, coalesce(precision_change < 0 OR recall_change < 0, false) AS regressed
FROM (
    SELECT model_name, model_version, run_id, run_precision, run_recall,
        lag(model_version) OVER history AS previous_version,
        run_precision - lag(run_precision) OVER history AS precision_change,
        run_recall - lag(run_recall) OVER history AS recall_change
    FROM versions JOIN run_values USING (run_id)
    WHERE number IS NOT NULL AND run_precision IS NOT NULL AND run_recall IS NOT NULL
    WINDOW history AS (PARTITION BY model_name ORDER BY number, model_version)
)
