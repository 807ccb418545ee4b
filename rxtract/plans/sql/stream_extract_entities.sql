WITH
-- include: lexicon
, sentences AS (
    SELECT DISTINCT sentence_id AS id, article_id, published_at,
        regexp_extract_all(sentence, '[^\t-\r ]+') AS tokens
    FROM incoming_sentences
),
-- include: extracted
SELECT id AS sentence_id, article_id, published_at, predicted FROM extracted
