SELECT run_id, min(event_time) AS created_at,
    min(event_time) FILTER (regexp_matches(event_type, '^COMPLETED$|FAILED|EXCEPTION')) AS ended_at,
    (epoch_us(min(event_time) FILTER (event_type = 'STARTED')) - epoch_us(created_at)) / 1e6
        AS queue_seconds,
    (epoch_us(ended_at) - epoch_us(created_at)) / 1e6 AS total_seconds,
    epoch_us(coalesce(ended_at, max(event_time))) - epoch_us(created_at) > 3000000000 AS over_wait_limit
FROM run_events GROUP BY run_id
