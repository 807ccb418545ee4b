WITH
-- include: cleaned
SELECT endpoint_name, example_id, sum(times)::BIGINT AS reply_count, count(*) AS answer_count,
    max(times) AS top_answer_count,
    sum(times * (times - 1)) / (reply_count * (reply_count - 1)) AS agreement
FROM (
    SELECT endpoint_name, example_id, list_sort(predicted_set), count(*) AS times
    FROM cleaned WHERE status_code = 200 AND prompt_name = 'standard' AND example_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY endpoint_name, example_id HAVING reply_count > 1
