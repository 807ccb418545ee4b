-- Adds literal_items to "bracketed". It covers the literals that models write: strings, integers,
-- constants and one level of nesting. The rest of Python's syntax is checked against Python.
outlines AS (
    SELECT *,
        regexp_replace(
            reply, '(?:(?:"(?:[^"\\\n\r]|\\.)*"|''[^''\\\n\r]*'')\s*)+|-?\d+|None|True|False', '§', 'g'
        ).regexp_replace('\s', '', 'g').regexp_replace('(.)\[(?:§,)*§?\]', '\1§', 'g') AS outline,
        regexp_extract_all(
            regexp_replace(reply, '^\s*.', ''),
            '(?:(?:"(?:[^"\\]|\\.)*"|''[^'']*'')\s*)+|-?\w+|\[[^\]]*\]'
        ) AS values_written
    FROM bracketed
),
literals AS (
    SELECT * EXCLUDE (outline, values_written),
        CASE
            WHEN regexp_full_match(outline, '\[(§,)*§?\]|\((§,)+§?\)') THEN [
                CASE
                    WHEN piece = 'None' THEN NULL
                    WHEN regexp_matches(piece, '^[-\w]') THEN lower(piece)
                    WHEN piece[1] = '[' THEN concat('[', array_to_string([
                        text[2:-2] FOR text IN regexp_extract_all(piece, '"[^"]*"|''[^'']*''')
                    ], ', '), ']')
                    ELSE array_to_string([
                        if(contains(text, '\'), text ->> '$', text[2:-2])
                        FOR text IN regexp_extract_all(piece, '"(?:[^"\\]|\\.)*"|''[^'']*''')
                    ], '')
                END
                FOR piece IN values_written
            ]
            WHEN regexp_full_match(outline, '§|\{[§:,]*\}') AND NOT contains(reply, '{[') THEN NULL
            ELSE []
        END AS literal_items
    FROM outlines
)
