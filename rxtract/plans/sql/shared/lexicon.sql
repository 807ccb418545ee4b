-- include: examples
, uses AS (
    SELECT example_id, token, list_contains(labels, token) AS labelled
    FROM (SELECT *, unnest(words) AS token FROM examples WHERE split = 'train')
),
token_counts AS (
    SELECT token, count(*) AS use_count, count(*) FILTER (labelled) AS labelled_count
    FROM uses GROUP BY token
),
lexicon AS (SELECT * FROM token_counts WHERE use_count >= 3 AND 2 * labelled_count >= use_count)
