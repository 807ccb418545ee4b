WITH
-- include: losses
, curves AS (
    SELECT run_id, list(step ORDER BY step) AS steps, list(loss ORDER BY step) AS curve,
        min(loss) AS best_loss
    FROM losses WHERE log_key = 'eval_loss' AND loss IS NOT NULL GROUP BY run_id
)
SELECT run_id, len(steps)::INT AS step_count, steps[list_position(curve, best_loss)] AS best_step,
    best_loss, steps[-1] AS last_step, curve[-1] AS last_loss, steps[place] AS plateau_step,
    (len(steps) - place)::INT AS steps_after_plateau
FROM (SELECT *, list_position([x <= best_loss + 0.01::DOUBLE FOR x IN curve], true) AS place FROM curves)
