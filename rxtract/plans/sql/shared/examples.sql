examples AS (
    SELECT example_id, split, sentence,
        [span.text FOR span IN spans] AS texts,
        list_distinct([lower(coalesce(text, 'none')) FOR text IN coalesce(texts, [])]) AS true_set,
        list_distinct([lower(text) FOR text IN coalesce(texts, [])]) AS labels,
        regexp_extract_all(coalesce(sentence, ''), '[^\t-\r ]+') AS tokens,
        [lower(token) FOR token IN tokens] AS words
    FROM annotated_sentences
)
