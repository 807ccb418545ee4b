training_runs AS (
    SELECT run_id, base_model,
        model_schema || '.drug_extraction_ft_' || regexp_replace(lower(base_model), '[^a-z0-9]', '_', 'g')
            AS model_name
    FROM experiment_runs
    WHERE lifecycle = 'active' AND model_name IS NOT NULL
)
