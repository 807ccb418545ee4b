WITH
-- include: lexicon
, settings AS (
    SELECT min_count, min_percent,
        (
            SELECT coalesce(list(token), []) FROM token_counts
            WHERE use_count >= min_count AND 100 * labelled_count >= min_percent * use_count
        ) AS known
    FROM (
        SELECT *, unnest([25, 50, 75, 95]) AS min_percent
        FROM (SELECT unnest([1, 3, 10, 30]) AS min_count)
    )
),
compared AS (
    SELECT min_count, min_percent, true_set, list_intersect(words, known) AS predicted_set
    FROM (
        SELECT *, unnest((SELECT list(settings) FROM settings), max_depth := 2)
        FROM examples WHERE split = 'test'
    )
),
-- include: scored
SELECT min_count, min_percent, len(known) AS lexicon_size,
    avg(row_precision) AS macro_precision, avg(row_recall) AS macro_recall
FROM settings LEFT JOIN scored USING (min_count, min_percent) GROUP BY ALL
