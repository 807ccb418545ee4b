"""Classifier that estimates how likely each entity from an untuned model is to be correct."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    contains,
    instr,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from rxtract.functions.cleaning import strict_list
from rxtract.functions.metrics import to_non_null_entity_set
from rxtract.functions.text import null_to_empty
from rxtract.models.classifier import (
    Classifier,
    suffix_features,
    named_features,
    word_shape,
)
from rxtract.names import GROUND_TRUTH_COL
from rxtract.relational.rows import explode_items

ACCEPTANCE_PROBABILITY = 0.5

_FEATURE_COLUMNS = ["endpoint_name", "entity", "occurrence", "before", "after"]


def fit(latest_replies: DataFrame, examples: DataFrame) -> Classifier:
    """Train the classifier on the latest reply per endpoint and annotated example."""
    labelled = latest_replies.join(
        examples.withColumn("labels", to_non_null_entity_set(GROUND_TRUTH_COL)),
        "example_id",
    )
    label = array_contains("labels", col("entity")).alias("label")
    training_counts = (
        _extract_candidates(labelled).groupBy(*_FEATURE_COLUMNS, label).count()
    )
    return Classifier.fit(training_counts.withColumn("terms", _build_features()))


def score_candidate_entities(
    latest_replies: DataFrame, examples: DataFrame, classifier: Classifier
) -> DataFrame:
    """Return ``probability`` and ``accepted`` for each entity in the replies to ``examples``."""
    candidates = _extract_candidates(
        latest_replies.join(examples.select("example_id", "sentence"), "example_id")
    )
    return classifier.with_probability(candidates, _build_features()).select(
        "endpoint_name",
        "example_id",
        "entity",
        "probability",
        (col("probability") >= ACCEPTANCE_PROBABILITY).alias("accepted"),
    )


def _extract_candidates(replies: DataFrame) -> DataFrame:
    """Extract each reply's distinct entities with their sentence match type and adjacent words."""
    space = lit(" ")
    text = concat(
        space, regexp_replace(lower(null_to_empty("sentence")), r"\s+", " "), space
    )
    entity, start = col("entity"), col("start")
    left_context = left("text", start - 1)
    right_context = substr("text", start + length(entity) + 2)
    match_type = when(start > 0, "word").when(contains("text", entity), "part")
    return (
        explode_items(
            replies.withColumn("text", text),
            to_non_null_entity_set(strict_list("reply")),
            "entity",
        )
        .withColumn("start", instr("text", concat(space, entity, space)))
        .withColumns(
            {
                "occurrence": match_type,
                "before": when(start > 0, substring_index(left_context, " ", -1)),
                "after": when(start > 0, substring_index(right_context, " ", 1)),
            }
        )
    )


def _build_features() -> Column:
    return named_features(
        endpoint=col("endpoint_name"),
        name=col("entity"),
        shape=word_shape("entity"),
        occurrence=col("occurrence"),
        before=col("before"),
        after=col("after"),
        **suffix_features("entity"),
    )
