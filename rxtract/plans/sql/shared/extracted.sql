-- Applies "lexicon" to the rows of "sentences", which have an id and tokens.
extracted AS (
    SELECT sentences.*, coalesce(hits, []) AS predicted
    FROM sentences LEFT JOIN (
        SELECT id, list(token ORDER BY place) AS hits
        FROM (SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM sentences)
        WHERE lower(token) IN (SELECT token FROM lexicon)
        GROUP BY id
    ) USING (id)
)
