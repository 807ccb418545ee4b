-- Adds tolerant_items and json_items to "bracketed".
lenient AS (
    SELECT *,
        if(body = '' OR contains(body, ','), strict_items, regexp_split_to_array(body, '[\t-\r ]+'))
            AS pieces,
        [replace(piece, '''', '') FOR piece IN pieces] AS tolerant_items,
        regexp_extract(reply, '\[[^\]\n]*\]') AS candidate,
        if(json_valid(candidate) AND NOT regexp_matches(candidate, ',\s*\]'), candidate, '[]')
            ->> '$[*]' AS json_items
    FROM bracketed
)
