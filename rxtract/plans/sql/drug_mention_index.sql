WITH
-- include: lexicon
SELECT lower(token) AS entity, count(*) AS mention_count, count(DISTINCT sentence_id) AS sentence_count,
    count(DISTINCT article_id) AS article_count,
    min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM (
    SELECT *, unnest(regexp_extract_all(sentence, '[^\t-\r ]+')) AS token
    FROM (SELECT DISTINCT * FROM incoming_sentences)
)
WHERE lower(token) IN (SELECT token FROM lexicon)
GROUP BY ALL
