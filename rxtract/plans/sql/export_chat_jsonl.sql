WITH
-- include: examples, prompt
SELECT split, (FROM prompt) AS system_content, coalesce(sentence, 'None') AS user_content,
    to_json(texts)::VARCHAR AS assistant_content
FROM examples WHERE split IN ('train', 'test')
