WITH
-- include: lexicon
, members AS (
    SELECT *, ((example_id % 5 + 5) % 5)::INT AS fold FROM examples WHERE split = 'train'
),
lexicons AS (
    SELECT fold, list(token) AS known
    FROM (
        SELECT fold, token FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM uses)
        WHERE fold <> (example_id % 5 + 5) % 5
        GROUP BY ALL HAVING count(*) >= 3 AND 2 * count(*) FILTER (labelled) >= count(*)
    )
    GROUP BY fold
),
compared AS (
    SELECT fold, coalesce(len(known), 0) AS lexicon_size, true_set,
        list_intersect(words, coalesce(known, [])) AS predicted_set
    FROM members LEFT JOIN lexicons USING (fold)
),
-- include: scored
SELECT fold, count(*) AS example_count, lexicon_size,
    avg(row_precision) AS macro_precision, avg(row_recall) AS macro_recall
FROM scored GROUP BY ALL
