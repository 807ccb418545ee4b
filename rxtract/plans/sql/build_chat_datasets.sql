WITH
-- include: examples, prompt
SELECT if(split = 'train', 'chat_train', 'chat_eval') AS table_name, example_id,
    [
        {'role': 'system', 'content': (FROM prompt)},
        {'role': 'user', 'content': coalesce(sentence, 'None')},
        {'role': 'assistant', 'content': to_json(texts)::VARCHAR}
    ] AS messages
FROM examples WHERE split IN ('train', 'test')
