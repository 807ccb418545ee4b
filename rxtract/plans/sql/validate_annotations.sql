WITH spans AS (
    SELECT *,
        row_number() OVER (PARTITION BY example_id, span.text, span.char_start, span.char_end) AS nth
    FROM (SELECT example_id, sentence, unnest(spans) AS span FROM annotated_sentences)
),
problems AS (
    SELECT example_id,
        CASE
            WHEN span.text IS NULL THEN 'null_text'
            WHEN (
                0 <= span.char_start AND span.char_start < span.char_end
                AND span.char_end <= length(sentence)
            ) IS NOT TRUE THEN 'bad_offsets'
            WHEN sentence[span.char_start + 1:span.char_end] <> span.text THEN 'text_mismatch'
            WHEN nth > 1 THEN 'repeated_span'
        END AS problem
    FROM spans
    UNION ALL
    SELECT example_id, 'unknown_split' FROM annotated_sentences WHERE split NOT IN ('train', 'test')
    UNION ALL
    SELECT example_id, 'blank_sentence' FROM annotated_sentences
    WHERE sentence IS NULL OR regexp_full_match(sentence, '[\t-\r ]*')
    UNION ALL
    SELECT example_id, 'null_spans' FROM annotated_sentences WHERE spans IS NULL
)
SELECT example_id, problem, count(*)::INT AS occurrences
FROM problems WHERE problem IS NOT NULL GROUP BY ALL
