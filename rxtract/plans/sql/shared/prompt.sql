prompt AS (SELECT prompt_text FROM system_prompts WHERE prompt_name = 'standard')
