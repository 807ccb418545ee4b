"""Entity-level error analysis of model predictions.

``scored`` rows come from :func:`rxtract.operators.scoring.with_scores`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    explode_outer,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    instr,
    levenshtein,
    lit,
    lower,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rxtract.functions.cleaning import parse_reply_by_model_kind, strict_list
from rxtract.functions.metrics import to_non_null_entity_set, safe_divide
from rxtract.functions.text import prevent_inlining
from rxtract.names import GROUND_TRUTH_COL
from rxtract.operators.predictions import (
    deduplicate_calls,
    filter_untuned_models,
    is_successful,
    with_model_kind,
)
from rxtract.operators.scoring import (
    explode_entity_matches,
    false_negatives,
    with_scores,
    false_positives,
)
from rxtract.relational.joins import join_skewed

MAX_MISSPELLING_EDITS = 2

# 2**14 registers give a standard error of 0.8%, using 16 KB per sketch.
_HLL_LOG_REGISTERS = 14

# These sizes keep the count error below 0.05% of the total. A 0.15% threshold therefore keeps every
# entity with a frequency of at least 0.2%, and none below 0.1%.
_SKETCH_MAX_ITEMS_TRACKED = 10_000
_TOP_K_PER_BUCKET = 5_000
_MIN_RELATIVE_FREQUENCY = 0.0015
_NUM_SKETCH_BUCKETS = 64


def compute_entity_scores(scored: DataFrame) -> DataFrame:
    """Compute TP, FP and FN counts, precision and recall for each entity."""
    in_prediction = col("in_prediction")
    in_truth = col("in_truth")
    counts = (
        explode_entity_matches(scored)
        .groupBy("entity")
        .agg(
            count_if(in_prediction & in_truth).alias("tp"),
            count_if(~in_truth).alias("fp"),
            count_if(~in_prediction).alias("fn"),
        )
    )
    return counts.withColumns(
        {
            "entity_precision": safe_divide("tp", col("tp") + col("fp")),
            "entity_recall": safe_divide("tp", col("tp") + col("fn")),
        }
    )


def get_top_errors(scored: DataFrame, limit: int) -> DataFrame:
    """Rank each endpoint's most frequent false positives and false negatives."""
    errors_by_kind = create_map(
        lit("false_positive"), false_positives(), lit("missed"), false_negatives()
    )
    counts = (
        scored.select(
            "endpoint_name", explode(errors_by_kind).alias("error_kind", "entities")
        )
        .select("endpoint_name", "error_kind", explode("entities").alias("entity"))
        .groupBy("endpoint_name", "error_kind", "entity")
        .agg(count("*").alias("error_count"))
    )
    # Spark applies the limit within each task first, so only the top-ranked rows are shuffled.
    rank_window = Window.partitionBy("endpoint_name", "error_kind").orderBy(
        desc("error_count"), "entity"
    )
    return (
        counts.withColumn("error_rank", row_number().over(rank_window))
        .filter(col("error_rank") <= limit)
        .select("endpoint_name", "error_kind", "error_rank", "entity", "error_count")
    )


def classify_false_positives(scored: DataFrame, id_col: str) -> DataFrame:
    """Label each false positive with the first matching ``cause`` and any related ``true_entity``."""
    trimmed_entity = col("core")
    true_entity = col("true_entity")

    def find_min_true_entity(predicate: Callable[[Column], Column]) -> Column:
        return array_min(F.filter("true_set", predicate))

    best_match = coalesce(
        when(array_contains("true_set", trimmed_entity), trimmed_entity),
        find_min_true_entity(lambda entity: entity.contains(trimmed_entity)),
        find_min_true_entity(
            lambda entity: levenshtein(entity, trimmed_entity, MAX_MISSPELLING_EDITS)
            >= 0
        ),
    )
    cause = (
        when(trimmed_entity == "", "blank")
        .when(true_entity == trimmed_entity, "formatting")
        .when(true_entity.contains(trimmed_entity), "fragment")
        .when(true_entity.isNotNull(), "misspelling")
        .when(lower("sentence").contains(trimmed_entity), "copied")
        .otherwise("invented")
    )
    return (
        scored.withColumn("entity", explode(false_positives()))
        .withColumn("core", btrim("entity", lit(" '\"")))
        .withColumn("true_entity", when(trimmed_entity != "", best_match))
        .select(id_col, "entity", cause.alias("cause"), true_entity)
    )


def check_mention_order(predictions: DataFrame) -> DataFrame:
    """Count, per endpoint, entities absent from the sentence and predictions in sentence order.

    Order is checked only for predictions with at least two entities found in the sentence.
    """
    with_positions = (
        predictions.filter(col("sentence").isNotNull())
        .select(
            "endpoint_name",
            array_remove(to_non_null_entity_set("predicted"), "").alias("items"),
            prevent_inlining(lower("sentence")).alias("text"),
        )
        .withColumn(
            "found", array_remove(transform("items", lambda x: instr("text", x)), 0)
        )
    )
    has_multiple_matches = size("found") >= 2
    counts = with_positions.groupBy("endpoint_name").agg(
        count("*").alias("prediction_count"),
        F.sum(size("items")).alias("item_count"),
        F.sum(size("items") - size("found")).alias("absent_count"),
        count_if(has_multiple_matches).alias("checked_count"),
        count_if(has_multiple_matches & (sort_array("found") == col("found"))).alias(
            "ordered_count"
        ),
    )
    return counts.withColumn(
        "ordered_share", try_divide("ordered_count", "checked_count")
    )


def estimate_vocabulary_sizes(replies: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Estimate the number of distinct predicted entities per endpoint and per model kind.

    Only HyperLogLog sketches are shuffled. Endpoint sketches are merged for each model kind.
    """
    entities = with_model_kind(replies.filter(is_successful()), endpoints).select(
        "endpoint_name",
        "model_kind",
        explode_outer(parse_reply_by_model_kind("reply", "model_kind")).alias("item"),
    )
    # Hash the values first because the sketch ignores empty strings.
    entity_hash = when(col("item").isNotNull(), xxhash64(lower("item")))
    sketches = entities.groupBy("endpoint_name", "model_kind").agg(
        hll_sketch_agg(entity_hash, _HLL_LOG_REGISTERS).alias("sketch")
    )
    scopes = create_map(lit("endpoint"), "endpoint_name", lit("kind"), "model_kind")
    return (
        sketches.select(explode(scopes).alias("scope", "scope_name"), "sketch")
        .groupBy("scope", "scope_name")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_items"))
    )


def find_frequent_false_positives(
    replies: DataFrame, endpoints: DataFrame, examples: DataFrame
) -> DataFrame:
    """Find entities that account for about 0.15% or more of untuned models' false positives.

    Hallucinated and misspelled entities form an unbounded long tail, which fixed-size frequent-item
    sketches keep out of the shuffle. Per-task sketches are merged into a fixed number of buckets.
    """
    calls = filter_untuned_models(replies.filter(is_successful()), endpoints)
    deduplicated_calls = deduplicate_calls(calls, "example_id", "reply")
    ground_truth = examples.select("example_id", GROUND_TRUTH_COL)
    labelled_calls = join_skewed(
        deduplicated_calls, ground_truth, "example_id", "reply_id", counted=calls
    )
    fp_entities = with_scores(labelled_calls, strict_list("reply")).select(
        explode(false_positives()).alias("name")
    )
    top_k = call_function(
        "approx_top_k",
        col("name"),
        lit(_TOP_K_PER_BUCKET),
        lit(_SKETCH_MAX_ITEMS_TRACKED),
    )
    buckets = (
        fp_entities.withColumn("lane", spark_partition_id() % _NUM_SKETCH_BUCKETS)
        .groupBy("lane")
        .agg(count("*").alias("size"), top_k.alias("leaders"))
    )
    return (
        buckets.agg(
            F.sum("size").alias("total_count"), collect_list("leaders").alias("leaders")
        )
        .select("total_count", inline(flatten("leaders")))
        .groupBy(col("item").alias("entity"))
        .agg(
            F.sum("count").alias("estimated_count"),
            F.max("total_count").alias("total_count"),
        )
        .filter(col("estimated_count") >= col("total_count") * _MIN_RELATIVE_FREQUENCY)
    )
