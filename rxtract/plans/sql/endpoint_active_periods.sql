WITH
-- include: calls
, spans AS (
    SELECT endpoint_name, reply_id, requested_at,
        requested_at + to_milliseconds(greatest(coalesce(latency_ms, 0), 0)) AS ended_at
    FROM calls
),
gaps AS (
    SELECT *,
        epoch_us(requested_at) - epoch_us(max(ended_at) OVER (
            PARTITION BY endpoint_name ORDER BY requested_at, reply_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS idle_micros
    FROM spans
),
periods AS (
    SELECT endpoint_name, min(requested_at) AS period_start, max(ended_at) AS period_end,
        count(*) AS call_count
    FROM (
        SELECT *, count(*) FILTER (idle_micros > 1800000000) OVER (
            PARTITION BY endpoint_name ORDER BY requested_at, reply_id
        ) AS period
        FROM gaps
    )
    GROUP BY endpoint_name, period
)
SELECT *,
    (epoch_us(period_start)
        - epoch_us(lag(period_end) OVER (PARTITION BY endpoint_name ORDER BY period_start))) / 1e6
        AS idle_seconds_before
FROM periods
