WITH
-- include: examples
SELECT split, count(*) AS example_count,
    count(*) FILTER (labels = []) AS unlabelled_count,
    coalesce(sum(list_count(texts)), 0)::BIGINT AS mention_count,
    len(list_distinct(flatten(list(labels)))) AS entity_count,
    max(length(sentence))::INT AS max_sentence_chars
FROM examples GROUP BY split
