SELECT example_id, prompt.prompt_name, prompt.prompt_text || sentence AS request_text,
    length(request_text)::INT AS request_chars
FROM (
    SELECT *, unnest((SELECT list(system_prompts) FROM system_prompts)) AS prompt
    FROM annotated_sentences WHERE split = 'test'
)
