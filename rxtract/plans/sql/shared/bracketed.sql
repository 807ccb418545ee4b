bracketed AS (
    SELECT *,
        regexp_extract(reply, '^\[([^\]]+)\](?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) AS body,
        if(body = '', [], regexp_split_to_array(body, ',[\t-\r ]*')) AS strict_items,
        status_code = 200 AND 1 = row_number() OVER (
            PARTITION BY endpoint_name, example_id, prompt_name, status_code
            ORDER BY requested_at DESC, reply_id DESC
        ) AS is_latest
    FROM (SELECT DISTINCT * FROM model_replies)
)
