-- include: examples, cleaned
, compared AS (SELECT * FROM predictions JOIN examples USING (example_id) WHERE split = 'test'),
-- include: scored
