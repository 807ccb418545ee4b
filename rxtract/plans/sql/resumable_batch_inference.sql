WITH
-- include: prompt
SELECT sentence_id,
    CASE WHEN request IS NULL THEN 'skipped' WHEN length(request) > 2000 THEN 'failed' ELSE 'ok' END
        AS outcome,
    if(outcome = 'ok', to_json(regexp_extract_all(request, '[A-Za-z]{11,}'))::VARCHAR, NULL) AS reply
FROM (SELECT DISTINCT sentence_id, (FROM prompt) || sentence AS request FROM incoming_sentences)
