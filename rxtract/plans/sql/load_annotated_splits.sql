WITH
-- include: examples
SELECT if(split = 'train', 'train_data', 'eval_data') AS table_name, example_id, sentence,
    texts AS human_annotated_entities
FROM examples WHERE split IN ('train', 'test')
