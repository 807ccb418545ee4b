WITH
-- include: calls
, forms AS (
    SELECT endpoint_name,
        regexp_replace(coalesce(reply, ''), '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS text,
        regexp_extract(text[2:], '[^\t-\r ]') AS first_inside,
        CASE
            WHEN text = '' THEN 'missing'
            WHEN strpos(text, '[') = 0 THEN 'no_list'
            WHEN strpos(text[strpos(text, '['):], ']') = 0 THEN 'unclosed'
            WHEN strpos(text, '[') > 1 THEN 'text_before'
            WHEN strpos(text, ']') < length(text) THEN 'text_after'
            WHEN first_inside = ']' THEN 'empty_list'
            WHEN first_inside = '"' THEN 'double_quoted'
            WHEN first_inside = '''' THEN 'single_quoted'
            ELSE 'bare'
        END AS reply_form
    FROM calls WHERE status_code = 200
)
SELECT endpoint_name, reply_form, count(*) AS reply_count,
    count(*) / sum(count(*)) OVER (PARTITION BY endpoint_name) AS reply_share
FROM forms GROUP BY endpoint_name, reply_form
