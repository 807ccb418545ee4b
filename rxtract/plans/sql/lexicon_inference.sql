WITH
-- include: lexicon
, sentences AS (SELECT example_id AS id, sentence, tokens FROM examples WHERE split = 'test'),
-- include: extracted
SELECT id AS example_id, predicted, if(sentence IS NULL, NULL, to_json(predicted)::VARCHAR) AS reply
FROM extracted
