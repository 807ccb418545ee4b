WITH
-- include: examples
SELECT example_id, [token FOR token IN tokens IF ascii(token) BETWEEN 65 AND 90] AS predicted,
    if(sentence IS NULL, NULL, concat('[', array_to_string(predicted, ', '), ']')) AS reply
FROM examples WHERE split = 'test'
