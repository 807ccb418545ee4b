WITH
-- include: calls
, totals AS (
    SELECT endpoint_name, count(*) AS call_count, count(*) FILTER (status_code <> 200) AS failed_count,
        coalesce(list(latency_ms ORDER BY latency_ms) FILTER (status_code = 200 AND latency_ms >= 0), [])
            AS timed
    FROM calls GROUP BY endpoint_name
)
SELECT endpoint_name, call_count, failed_count, len(timed) AS timed_count, list_avg(timed) AS mean_ms,
    timed[(len(timed) * 50 + 99) // 100] AS median_ms, timed[(len(timed) * 95 + 99) // 100] AS p95_ms,
    (SELECT list_avg(timed) FROM totals WHERE endpoint_name = 'baseline_small') / nullif(mean_ms, 0)
        AS speedup
FROM totals
