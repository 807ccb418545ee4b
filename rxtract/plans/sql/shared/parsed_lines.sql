-- Parses the column json_line of "lines". DuckDB would let trailing commas pass.
parsed_lines AS (
    SELECT *,
        if(json_valid(json_line) AND NOT regexp_matches(json_line, ',\s*\]?\s*\}\s*$'), json_line, '0')
            AS document,
        coalesce(
            json_type(document, '$.sentence') = 'VARCHAR'
            AND json_type(document, '$.spans') = 'ARRAY'
            AND len([1 FOR kind IN json_type(document, '$.spans[*].text') IF kind = 'VARCHAR'])
                = json_array_length(document, '$.spans'),
            false
        ) AS accepted,
        if(accepted, json_extract_string(document, '$.sentence'), NULL) AS sentence,
        if(accepted, json_extract_string(document, '$.spans[*].text'), NULL) AS texts
    FROM lines
)
