WITH
-- include: lexicon
SELECT *, labelled_count / use_count AS label_rate FROM lexicon
