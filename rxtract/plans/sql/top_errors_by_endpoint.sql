WITH
-- include: scored_predictions
, counts AS (
    SELECT endpoint_name, if(entity IN true_set, 'missed', 'false_positive') AS error_kind, entity,
        count(*) AS error_count
    FROM (SELECT *, unnest(predicted_set || true_set) AS entity FROM scored)
    WHERE (entity IN true_set) <> (entity IN predicted_set)
    GROUP BY ALL
)
SELECT endpoint_name, error_kind,
    (row_number() OVER (PARTITION BY endpoint_name, error_kind ORDER BY error_count DESC, entity))::INT
        AS error_rank,
    entity, error_count
FROM counts QUALIFY error_rank <= 20
