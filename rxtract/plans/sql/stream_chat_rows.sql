WITH lines AS (SELECT * FROM annotation_lines WHERE split IN ('train', 'test')),
-- include: parsed_lines, prompt
SELECT line_id, split,
    [
        {'role': 'system', 'content': (FROM prompt)},
        {'role': 'user', 'content': sentence},
        {'role': 'assistant', 'content': to_json(texts)::VARCHAR}
    ] AS messages
FROM parsed_lines WHERE accepted
