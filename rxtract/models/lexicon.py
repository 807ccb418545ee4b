"""Count-based lexicon model of the tokens that are usually annotated as drug names."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    col,
    collect_list,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rxtract.functions.metrics import to_entity_set, to_non_null_entity_set
from rxtract.functions.prompts import format_json_reply
from rxtract.functions.text import tokens
from rxtract.names import GROUND_TRUTH_COL
from rxtract.relational.rows import explode_items
from rxtract.relational.words import join_dictionary
from rxtract.sources.local import create_local_df
from rxtract.sources.storage import Scratch, materialize

MIN_COUNT = 3
MIN_RATE = 0.5


def count_token_labels(
    examples: DataFrame, *group_cols: str, labels: Column | None = None
) -> DataFrame:
    """Count the total and labelled occurrences of each lower-cased ``token``.

    An occurrence is labelled if the token is in its example's ``labels``, which default to the
    lower-cased span texts.
    """
    labelled = examples.withColumn(
        "labels", to_non_null_entity_set(GROUND_TRUTH_COL) if labels is None else labels
    )
    return (
        explode_items(labelled, tokens(lower("sentence")), "token")
        .groupBy("token", *group_cols)
        .agg(
            F.count("*").alias("use_count"),
            count_if(array_contains("labels", col("token"))).alias("labelled_count"),
        )
    )


def fit(
    examples: DataFrame, min_count: int = MIN_COUNT, min_rate: float = MIN_RATE
) -> DataFrame:
    """Build a lexicon of tokens with count >= ``min_count`` and label rate >= ``min_rate``."""
    counts = count_token_labels(examples)
    return counts.filter(_meets_thresholds(min_count, min_rate)).withColumn(
        "label_rate", _label_rate()
    )


def predict(
    sentences: DataFrame,
    lexicon: DataFrame,
    key_cols: Sequence[str],
    scratch: Scratch | None = None,
    is_small_lexicon: bool | None = None,
    gather_apart: bool = False,
) -> DataFrame:
    """Return ``key_cols`` and ``predicted``, the matching tokens in their original case and order.

    ``key_cols`` must uniquely identify a row. ``scratch`` and ``is_small_lexicon`` are passed to
    :func:`join_dictionary`. If ``gather_apart`` is set, matches are repartitioned before
    aggregation so that no task performs both the lookup and the sort.
    """
    sentence_tokens = sentences.select(
        *key_cols, posexplode_outer(tokens("sentence")).alias("position", "written")
    ).withColumn("token", lower("written"))
    # Always keep the first token so that sentences without matches need not be joined back in.
    keep_condition = col("listed") | (zeroifnull("position") == 0)
    mention = when(col("listed"), struct("position", "written"))
    matches = join_dictionary(
        sentence_tokens,
        lexicon.select("token"),
        "token",
        struct(*key_cols),
        keep_condition,
        scratch,
        is_small_lexicon,
    )
    return (
        (matches.repartition(*key_cols) if gather_apart else matches)
        .groupBy(*key_cols)
        .agg(sort_array(collect_list(mention))["written"].alias("predicted"))
    )


def replies(sentences: DataFrame, lexicon: DataFrame, id_col: str) -> DataFrame:
    """Run :func:`predict` and add a ``reply`` in tuned-model format (null for a null sentence)."""
    flagged = sentences.withColumn("asked", isnotnull("sentence"))
    predictions = predict(flagged, lexicon, [id_col, "asked"])
    reply = when(col("asked"), format_json_reply("predicted")).alias("reply")
    return predictions.select(id_col, "predicted", reply)


def build_mention_index(feed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count mentions, sentences and articles per lexicon token, with first and last publish times."""
    sentences = feed.select(
        "sentence_id", "article_id", "published_at", "sentence"
    ).distinct()
    tokenized = sentences.withColumn("words", sort_array(tokens(lower("sentence"))))
    # Each sentence's tokens are sorted, so duplicates are adjacent.
    first_in_sentence = ~col("token").eqNullSafe(get("words", col("position") - 1))
    occurrences = explode_items(tokenized, "words", "token").select(
        "token",
        "sentence_id",
        "article_id",
        "published_at",
        first_in_sentence.alias("first"),
    )
    article_stats = (
        join_dictionary(
            occurrences, lexicon.select("token"), "token", "sentence_id", where="listed"
        )
        .groupBy("token", "article_id")
        .agg(
            F.count("*").alias("mentions"),
            count_if("first").alias("sentences"),
            F.min("published_at").alias("earliest"),
            F.max("published_at").alias("latest"),
        )
    )
    return article_stats.groupBy(col("token").alias("entity")).agg(
        F.sum("mentions").alias("mention_count"),
        F.sum("sentences").alias("sentence_count"),
        F.count("article_id").alias("article_count"),
        F.min("earliest").alias("first_published_at"),
        F.max("latest").alias("last_published_at"),
    )


def sweep_thresholds(
    train: DataFrame,
    held_out: DataFrame,
    min_counts: Sequence[int],
    min_percents: Sequence[int],
) -> DataFrame:
    """Compute lexicon size and held-out scores for each threshold pair, in one pass per split."""
    grid = [
        (index, *setting)
        for index, setting in enumerate(product(min_counts, min_percents))
    ]
    qualifying_trials = [
        when(_meets_thresholds(count, percent / 100), index)
        for index, count, percent in grid
    ]
    lexicons = materialize(
        count_token_labels(train)
        .filter(_meets_thresholds(min(min_counts), min(min_percents) / 100))
        .select("token", array_compact(array(*qualifying_trials)).alias("trials"))
    )
    settings = create_local_df(
        train.sparkSession, grid, "setting int, min_count int, min_percent int"
    )
    settings = settings.withColumn("example_count", held_out.agg(F.count("*")).scalar())
    matches = _match_lexicon_tokens(held_out, lexicons).withColumn(
        "setting", explode("trials")
    )
    return _with_trial_metrics(settings, lexicons, matches, "setting").drop(
        "setting", "example_count"
    )


def cross_validate(examples: DataFrame, num_folds: int) -> DataFrame:
    """Run k-fold cross-validation by example ID and return each fold's lexicon size and scores.

    Sentences are tokenized and counted once. Each fold's counts are reused to build the lexicons
    for all other folds.
    """
    fold_examples = examples.withColumn(
        "fold", pmod("example_id", lit(num_folds)).cast("int")
    )
    other_folds = array_remove(lit(list(range(num_folds))), col("fold"))
    lexicons = materialize(
        count_token_labels(fold_examples, "fold")
        .repartition("token")
        .withColumn("trial", explode(other_folds))
        .groupBy("token", "trial")
        .agg(*[F.sum(name).alias(name) for name in ("use_count", "labelled_count")])
        .filter(_meets_thresholds(MIN_COUNT, MIN_RATE))
        .groupBy("token")
        .agg(collect_list("trial").alias("trials"))
    )
    fold_sizes = fold_examples.groupBy("fold").agg(F.count("*").alias("example_count"))
    matches = _match_lexicon_tokens(fold_examples, lexicons, "fold").filter(
        array_contains("trials", col("fold"))
    )
    return _with_trial_metrics(fold_sizes, lexicons, matches, "fold")


def _label_rate() -> Column:
    return col("labelled_count") / col("use_count")


def _meets_thresholds(min_count: int, min_rate: float) -> Column:
    return (col("use_count") >= min_count) & (_label_rate() >= min_rate)


def _match_lexicon_tokens(
    examples: DataFrame, lexicons: DataFrame, *keep_cols: str
) -> DataFrame:
    """Match each example's distinct tokens against ``lexicons(token, trials)`` for scoring."""
    with_truth = examples.withColumn("true_set", to_entity_set(GROUND_TRUTH_COL))
    example_tokens = explode_items(
        with_truth, array_distinct(tokens(lower("sentence"))), "token"
    ).select(
        "example_id",
        "token",
        *keep_cols,
        array_contains("true_set", col("token")).alias("right"),
        size("true_set").alias("true_count"),
    )
    return join_dictionary(
        example_tokens, lexicons, "token", "example_id", where="listed"
    )


def _with_trial_metrics(
    trials: DataFrame, lexicons: DataFrame, matches: DataFrame, trial_col: str
) -> DataFrame:
    """Add each trial's lexicon size and macro scores. An example without matches scores 0."""
    true_positives = count_if("right")
    example_scores = matches.groupBy("example_id", trial_col).agg(
        (true_positives / F.count("*")).alias("precision"),
        try_divide(true_positives, F.max("true_count")).alias("recall"),
    )
    score_sums = example_scores.groupBy(trial_col).agg(
        *[F.sum(name).alias(name) for name in ("precision", "recall")]
    )
    lexicon_sizes = (
        lexicons.select(explode("trials").alias(trial_col)).groupBy(trial_col).count()
    )
    return (
        trials.join(lexicon_sizes, trial_col, "left")
        .join(score_sums, trial_col, "left")
        .select(
            *trials.columns,
            zeroifnull("count").alias("lexicon_size"),
            try_divide(zeroifnull("precision"), "example_count").alias(
                "macro_precision"
            ),
            try_divide(zeroifnull("recall"), "example_count").alias("macro_recall"),
        )
    )
