"""Inter-model agreement and self-consistency metrics.

``predictions`` has one row per endpoint and example. The row count per example is therefore bounded
by the number of endpoints, regardless of request volume, so it is safe to collect them in an array.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from rxtract.functions.cleaning import parse_reply_by_model_kind
from rxtract.functions.metrics import to_entity_set, safe_divide
from rxtract.functions.text import empty_string_array, tokens
from rxtract.names import GROUND_TRUTH_COL
from rxtract.operators.predictions import (
    PREDICTION_KEY,
    answers,
    deduplicate_calls,
    with_model_kind,
)
from rxtract.operators.scoring import with_scores
from rxtract.sources.storage import materialize


def compute_pairwise_agreement(predictions: DataFrame) -> DataFrame:
    """Compute shared examples, exact matches and mean Jaccard similarity per endpoint pair.

    Each example contributes at most once to each output row, and pairs are partially aggregated
    in the task that generates them, so they are never shuffled.
    """
    subsequent_answers = F.slice("answers", col("index") + 2, size("answers"))
    pairs = (
        _group_answers_by_example(predictions)
        .select("answers", posexplode("answers").alias("index", "a"))
        .select("a", explode(subsequent_answers).alias("b"))
        .withColumn("common", size(array_intersect("a.names", "b.names")))
        .withColumn("either", size("a.names") + size("b.names") - col("common"))
    )
    return pairs.groupBy(
        col("a.endpoint_name").alias("endpoint_a"),
        col("b.endpoint_name").alias("endpoint_b"),
    ).agg(
        F.count("*").alias("shared_count"),
        count_if(col("common") == col("either")).alias("equal_count"),
        avg(coalesce(try_divide("common", "either"), lit(1.0))).alias("mean_overlap"),
    )


def compute_majority_vote(predictions: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each example's strict-majority entities, with their precision and recall."""
    with_votes = examples.join(_count_votes(predictions), "example_id", "left")
    return with_scores(with_votes, "voted_entities").select(
        "example_id",
        zeroifnull("voter_count").alias("voter_count"),
        coalesce("voted_entities", empty_string_array()).alias("voted_entities"),
        "row_precision",
        "row_recall",
    )


def find_unannotated_consensus(
    predictions: DataFrame, examples: DataFrame, min_votes: int
) -> DataFrame:
    """Find unannotated sentence tokens that win a majority vote with at least ``min_votes``."""
    entity = col("entity")
    vote_count = size("votes") - size(array_remove("votes", entity))
    annotated_tokens = tokens(lower(array_join(GROUND_TRUTH_COL, " ")))
    unannotated_tokens = array_except(tokens(lower("sentence")), annotated_tokens)
    return (
        examples.join(_count_votes(predictions), "example_id")
        .withColumn(
            "entity", explode(array_intersect("voted_entities", unannotated_tokens))
        )
        .select("example_id", entity, vote_count.alias("vote_count"), "voter_count")
        .filter(col("vote_count") >= min_votes)
    )


def compute_answer_stability(replies: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Measure answer consistency for each example that an endpoint answered more than once.

    ``agreement`` is the fraction of reply pairs with the same answer. It is derived from the reply
    count per answer, without generating the pairs.
    """
    calls = with_model_kind(
        deduplicate_calls(answers(replies), *PREDICTION_KEY, "reply"), endpoints
    )
    answer = sort_array(to_entity_set(parse_reply_by_model_kind("reply", "model_kind")))
    answer_counts = (
        calls.withColumn("answer", answer).groupBy(*PREDICTION_KEY, "answer").count()
    )
    count, total = col("count"), F.sum("count")
    return (
        answer_counts.groupBy("endpoint_name", "example_id")
        .agg(
            total.alias("reply_count"),
            F.count("*").alias("answer_count"),
            F.max(count).alias("top_answer_count"),
            safe_divide(F.sum(count * (count - 1.0)), total * (total - 1.0)).alias(
                "agreement"
            ),
        )
        .filter(col("reply_count") >= 2)
    )


def compute_consensus_weights(predictions: DataFrame, iterations: int) -> DataFrame:
    """Estimate each endpoint's ``reliability`` as its F1 against the reliability-weighted vote.

    The update depends only on an entity's vote pattern: which endpoints answered the example and
    which predicted the entity. Entities are therefore pre-aggregated by pattern (at most 3**e for
    e endpoints), and each iteration reads these counts instead of the predictions.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    vote_patterns = materialize(_count_vote_patterns(predictions))
    reliabilities = _update_weights(
        vote_patterns, safe_divide(size("supporters"), size("voters"))
    )
    for _ in range(iterations - 1):
        weights = dict(reliabilities.select("endpoint_name", "reliability").collect())
        reliabilities = _update_weights(vote_patterns, _weighted_vote_share(weights))
    return reliabilities


def _group_answers_by_example(predictions: DataFrame) -> DataFrame:
    with_entities = predictions.withColumn("names", to_entity_set("predicted"))
    sorted_answers = sort_array(collect_list(struct("endpoint_name", "names")))
    return with_entities.groupBy("example_id").agg(sorted_answers.alias("answers"))


def _count_votes(predictions: DataFrame) -> DataFrame:
    # Votes are sorted, so an entity has a majority if it also appears voter_count // 2 places later.
    majority_offset = shiftright("voter_count", 1)
    majority_entities = F.filter(
        "votes", lambda entity, index: entity == get("votes", index + majority_offset)
    )
    return (
        _group_answers_by_example(predictions)
        .withColumn("voter_count", size("answers"))
        .withColumn("votes", sort_array(flatten("answers.names")))
        .withColumn("voted_entities", array_distinct(majority_entities))
    )


def _count_vote_patterns(predictions: DataFrame) -> DataFrame:
    entities = array_distinct(flatten("answers.names"))
    supporting_answers = F.filter(
        "answers", lambda answer: array_contains(answer["names"], col("name"))
    )
    return (
        _group_answers_by_example(predictions)
        .filter(size("answers") >= 2)
        .select("answers", posexplode_outer(entities).alias("index", "name"))
        .groupBy(
            col("answers.endpoint_name").alias("voters"),
            supporting_answers["endpoint_name"].alias("supporters"),
        )
        .agg(
            F.count("name").alias("names"),
            count_if(zeroifnull("index") == 0).alias("examples"),
        )
    )


def _weighted_vote_share(weights: dict[str, float]) -> Column:
    weight_map = from_json(lit(json.dumps(weights)), "map<string, double>")

    def sum_weights(endpoints_col: str) -> Column:
        return aggregate(
            endpoints_col, lit(0.0), lambda acc, endpoint: acc + weight_map[endpoint]
        )

    return safe_divide(sum_weights("supporters"), sum_weights("voters"))


def _update_weights(vote_patterns: DataFrame, vote_share: Column) -> DataFrame:
    is_supporter = array_contains("supporters", col("endpoint_name")).cast("int")
    predicted_count = F.sum(is_supporter * col("names"))
    expected_tp = F.sum(is_supporter * col("belief"))
    return (
        vote_patterns.withColumn("belief", vote_share * col("names"))
        .withColumn("endpoint_name", explode("voters"))
        .groupBy("endpoint_name")
        .agg(
            F.sum("examples").alias("example_count"),
            predicted_count.alias("item_count"),
            safe_divide(2 * expected_tp, predicted_count + F.sum("belief")).alias(
                "reliability"
            ),
        )
    )
