WITH lines AS (
    SELECT unnest(regexp_split_to_array(json_line, '[\r\n]')) AS json_line
    FROM annotation_lines WHERE split = 'train'
),
-- include: parsed_lines, lexicon
, more_uses AS (
    SELECT token, list_contains([lower(text) FOR text IN texts], token) AS labelled
    FROM (
        SELECT texts, lower(unnest(regexp_extract_all(sentence, '[^\t-\r ]+'))) AS token
        FROM parsed_lines WHERE accepted
    )
),
refitted AS (
    SELECT token FROM (SELECT token, labelled FROM uses UNION ALL FROM more_uses)
    GROUP BY token HAVING count(*) >= 3 AND 2 * count(*) FILTER (labelled) >= count(*)
),
feed AS (
    SELECT DISTINCT sentence_id, regexp_extract_all(sentence, '[^\t-\r ]+') AS tokens
    FROM incoming_sentences
),
mentions AS (
    SELECT *, lower(written) AS name,
        lower(written) IN (SELECT token FROM lexicon) AS in_old,
        lower(written) IN (FROM refitted) AS in_new
    FROM (SELECT sentence_id, unnest(tokens) AS written, generate_subscripts(tokens, 1) AS place FROM feed)
)
SELECT sentence_id, 1 AS old_version, 2 AS new_version,
    coalesce(list(written ORDER BY place) FILTER (in_new), []) AS predicted,
    coalesce(list(DISTINCT name ORDER BY name) FILTER (in_new AND NOT in_old), []) AS gained_entities,
    coalesce(list(DISTINCT name ORDER BY name) FILTER (in_old AND NOT in_new), []) AS lost_entities
FROM feed LEFT JOIN mentions USING (sentence_id)
GROUP BY sentence_id
