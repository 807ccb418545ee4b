WITH
-- include: scored_predictions
SELECT endpoint_name, count(*) AS example_count, sum(tp)::BIGINT AS found_count,
    (coalesce(sum(input_tokens), 0) + coalesce(sum(output_tokens), 0))::BIGINT AS token_count,
    token_count / nullif(found_count, 0) AS tokens_per_found_name
FROM scored GROUP BY endpoint_name
