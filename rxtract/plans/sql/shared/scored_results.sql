-- include: results
, compared AS (SELECT * FROM results),
-- include: scored
