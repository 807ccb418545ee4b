WITH lines AS (
    SELECT split, unnest(regexp_split_to_array(json_line, '[\r\n]')) AS json_line
    FROM annotation_lines WHERE split IN ('train', 'test')
),
-- include: parsed_lines
SELECT split, accepted, sentence, texts AS human_annotated_entities,
    if(accepted, NULL, json_line) AS bad_line
FROM parsed_lines WHERE regexp_matches(json_line, '[^\t-\r ]')
