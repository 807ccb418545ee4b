WITH
-- include: calls
, wanted AS (
    SELECT example_id, unnest((SELECT list(endpoint_name) FROM serving_endpoints)) AS endpoint_name
    FROM annotated_sentences WHERE split = 'test' AND sentence IS NOT NULL
)
SELECT endpoint_name, example_id, count(reply_id) AS attempt_count,
    last(status_code ORDER BY requested_at, reply_id) AS last_status_code,
    max(requested_at) AS last_requested_at
FROM wanted LEFT JOIN (FROM calls WHERE prompt_name = 'standard') USING (endpoint_name, example_id)
GROUP BY ALL HAVING count(*) FILTER (status_code = 200) = 0
