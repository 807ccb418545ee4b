WITH lines AS (FROM annotation_lines),
-- include: parsed_lines, examples, prompt
SELECT split,
    [
        {'role': 'system', 'content': (FROM prompt)},
        {'role': 'user', 'content': coalesce(sentence, 'None')},
        {'role': 'assistant', 'content': to_json(texts)::VARCHAR}
    ] AS messages
FROM (
    SELECT split, sentence, texts FROM examples
    UNION ALL
    SELECT split, sentence, texts FROM parsed_lines WHERE accepted
)
WHERE split IN ('train', 'test')
