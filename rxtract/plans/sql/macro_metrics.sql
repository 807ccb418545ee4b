WITH
-- include: scored_results
SELECT count(*) AS row_count, avg(row_precision) AS macro_precision, avg(row_recall) AS macro_recall
FROM scored
