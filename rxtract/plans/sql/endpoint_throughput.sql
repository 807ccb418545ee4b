WITH
-- include: calls
SELECT endpoint_name, date_trunc('minute', requested_at) AS minute_start, count(*) AS call_count,
    count(*) FILTER (status_code = 429) AS throttled_count,
    (coalesce(sum(input_tokens), 0) + coalesce(sum(output_tokens), 0))::BIGINT AS token_count,
    token_count / 60 AS tokens_per_s,
    if(max_tokens_per_s > 0, tokens_per_s / max_tokens_per_s, NULL) AS utilization
FROM calls LEFT JOIN serving_endpoints USING (endpoint_name)
GROUP BY endpoint_name, minute_start, max_tokens_per_s
