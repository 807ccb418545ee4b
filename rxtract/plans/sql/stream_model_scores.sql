WITH
-- include: scored_predictions
SELECT endpoint_name, count(*) AS example_count,
    avg(row_precision) AS macro_precision, avg(row_recall) AS macro_recall
FROM scored GROUP BY endpoint_name
