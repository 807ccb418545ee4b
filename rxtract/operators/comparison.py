"""Comparisons of models and prompts against the annotations.

``scored`` is the result of :func:`rxtract.operators.predictions.scored_predictions`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    avg,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    length,
    size,
    sort_array,
    struct,
    when,
)

from rxtract.functions.cleaning import strict_list
from rxtract.functions.metrics import to_entity_set, safe_divide
from rxtract.names import STANDARD_PROMPT, GROUND_TRUTH_COL
from rxtract.operators.predictions import (
    PREDICTION_KEY,
    REPLY_ORDER,
    filter_untuned_models,
    scored_predictions,
    is_successful,
)
from rxtract.operators.scoring import (
    macro_score_aggs,
    false_negatives,
    with_scores,
    false_positives,
)
from rxtract.relational.bootstrap import bootstrap_means
from rxtract.relational.rows import get_latest_per_key

MEDIUM_SENTENCE_CHARS = 100
LONG_SENTENCE_CHARS = 250
MANY_ENTITIES_THRESHOLD = 4
COMMON_NAME_MIN_EXAMPLES = 10


def compute_endpoint_scores(scored: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Compute macro, micro and exact-match scores per endpoint (null if it has no predictions)."""
    total_tp = F.sum("tp")
    is_exact_match = col("fp") + col("fn") == 0
    scores = scored.groupBy("endpoint_name").agg(
        count("*").alias("example_count"),
        *macro_score_aggs(),
        safe_divide(total_tp, total_tp + F.sum("fp")).alias("micro_precision"),
        safe_divide(total_tp, total_tp + F.sum("fn")).alias("micro_recall"),
        avg(is_exact_match.cast("int")).alias("exact_match_share"),
    )
    all_endpoints = endpoints.select("endpoint_name", "model_kind")
    return all_endpoints.join(scores, "endpoint_name", "left").fillna(
        {"example_count": 0}
    )


def compute_prompt_gains(
    replies: DataFrame, endpoints: DataFrame, examples: DataFrame
) -> DataFrame:
    """Score untuned models under each alternative prompt and the standard one on paired examples."""
    keys = [*PREDICTION_KEY, "prompt_name"]
    calls = filter_untuned_models(replies.filter(is_successful()), endpoints)
    latest_replies = get_latest_per_key(
        calls.select(*keys, *REPLY_ORDER, "reply"), keys, REPLY_ORDER
    )
    is_standard = col("prompt_name") == STANDARD_PROMPT

    standard_replies = latest_replies.filter(is_standard).join(examples, "example_id")
    standard_scores = with_scores(standard_replies, strict_list("reply")).select(
        *PREDICTION_KEY,
        GROUND_TRUTH_COL,
        col("row_precision").alias("standard_precision"),
        col("row_recall").alias("standard_recall"),
    )
    pairs = latest_replies.filter(~is_standard).join(standard_scores, PREDICTION_KEY)
    return (
        with_scores(pairs, strict_list("reply"))
        .groupBy("endpoint_name", "prompt_name")
        .agg(
            count("*").alias("pair_count"),
            *macro_score_aggs(),
            avg("standard_precision").alias("standard_precision"),
            avg("standard_recall").alias("standard_recall"),
        )
    )


def compute_slice_scores(scored: DataFrame) -> DataFrame:
    """Compute macro scores by endpoint, sentence length and true entity count, with subtotals."""
    sentence_length = length("sentence")
    entity_count = size("true_set")
    bands = {
        "length_band": when(sentence_length >= LONG_SENTENCE_CHARS, "long")
        .when(sentence_length >= MEDIUM_SENTENCE_CHARS, "medium")
        .otherwise("short"),
        "entity_band": when(
            entity_count >= MANY_ENTITIES_THRESHOLD, f"{MANY_ENTITIES_THRESHOLD}+"
        ).otherwise(entity_count.cast("string")),
    }
    slices = [["length_band", "entity_band"], ["length_band"], ["entity_band"], []]
    return (
        scored.withColumns(bands)
        .groupingSets(
            [["endpoint_name", *columns] for columns in slices], "endpoint_name", *bands
        )
        .agg(count("*").alias("example_count"), *macro_score_aggs())
        .fillna("all", list(bands))
    )


def compute_recall_by_frequency(
    scored: DataFrame, train_examples: DataFrame
) -> DataFrame:
    """Compute each endpoint's recall on entities that are unseen, rare or common in training."""
    frequencies = (
        train_examples.select(explode(to_entity_set(GROUND_TRUTH_COL)).alias("name"))
        .groupBy("name")
        .agg(count("*").alias("frequency"))
    )
    entity_counts = (
        scored.withColumn("name", explode_outer("true_set"))
        .groupBy("endpoint_name", "name")
        .agg(
            count("*").alias("true_count"),
            count_if(array_contains("predicted_set", col("name"))).alias("found_count"),
        )
        .filter(col("name").isNotNull())
    )
    band = (
        when(col("frequency").isNull(), "unseen")
        .when(col("frequency") < COMMON_NAME_MIN_EXAMPLES, "rare")
        .otherwise("common")
    )
    return (
        entity_counts.join(frequencies, "name", "left")
        .groupBy("endpoint_name", band.alias("frequency_band"))
        .agg(
            count("*").alias("name_count"),
            F.sum("true_count").alias("true_count"),
            F.sum("found_count").alias("found_count"),
        )
        .withColumn("micro_recall", col("found_count") / col("true_count"))
    )


def compute_paired_scores(
    replies: DataFrame,
    endpoints: DataFrame,
    examples: DataFrame,
    baseline_endpoint: str,
    tuned_endpoint: str,
) -> DataFrame:
    """Return ``baseline`` and ``tuned`` score structs for each example both endpoints answered.

    Each struct holds ``precision``, ``recall``, ``missed`` (false negatives) and ``wrong``
    (false positives).
    """
    endpoint_replies = replies.filter(
        col("endpoint_name").isin(baseline_endpoint, tuned_endpoint)
    )
    outcome = struct(
        col("row_precision").alias("precision"),
        col("row_recall").alias("recall"),
        false_negatives().alias("missed"),
        false_positives().alias("wrong"),
    )
    pivot_aggs = [
        F.max(when(col("endpoint_name") == endpoint, col("outcome"))).alias(col_name)
        for col_name, endpoint in (
            ("baseline", baseline_endpoint),
            ("tuned", tuned_endpoint),
        )
    ]
    scored = scored_predictions(endpoint_replies, endpoints, examples).withColumn(
        "outcome", outcome
    )
    return scored.groupBy("example_id").agg(*pivot_aggs).dropna()


def find_regressions(paired_scores: DataFrame) -> DataFrame:
    """Return the :func:`compute_paired_scores` rows where tuning lowered precision or recall.

    Each row lists the new false negatives and false positives.
    """
    baseline = col("baseline")
    tuned = col("tuned")
    is_regression = (tuned["precision"] < baseline["precision"]) | (
        tuned["recall"] < baseline["recall"]
    )
    return paired_scores.filter(is_regression).select(
        "example_id",
        baseline["precision"].alias("baseline_precision"),
        baseline["recall"].alias("baseline_recall"),
        tuned["precision"].alias("tuned_precision"),
        tuned["recall"].alias("tuned_recall"),
        sort_array(array_except(tuned["missed"], baseline["missed"])).alias(
            "lost_entities"
        ),
        sort_array(array_except(tuned["wrong"], baseline["wrong"])).alias(
            "new_false_entities"
        ),
    )


def compute_gain_intervals(
    paired_scores: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Compute mean gains from :func:`compute_paired_scores`, with 95% bootstrap intervals."""
    metrics = ["precision", "recall"]
    gains = paired_scores.select(
        *[(col("tuned")[m] - col("baseline")[m]).alias(m) for m in metrics]
    )
    # Floating-point sums depend on task completion order, so round to keep reruns reproducible.
    return bootstrap_means(
        gains, metrics, num_resamples, confidence=0.95, seed=seed
    ).select(
        "metric",
        col("row_count").alias("pair_count"),
        *[F.round(name, 12).alias(f"{name}_gain") for name in ("mean", "low", "high")],
    )
