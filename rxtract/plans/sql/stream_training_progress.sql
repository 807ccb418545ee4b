WITH
-- include: losses
SELECT run_id, log_key, count(*)::INT AS step_count, max(step) AS last_step,
    last(loss ORDER BY step) AS last_loss,
    first(step ORDER BY loss, step) FILTER (loss IS NOT NULL) AS best_step, min(loss) AS best_loss
FROM losses GROUP BY ALL
