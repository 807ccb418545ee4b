"""Precision and recall of predicted against ground-truth entities, compared as lowercase sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_union,
    avg,
    col,
    count,
    explode,
    lit,
)

from rxtract.functions.metrics import to_entity_set
from rxtract.names import GROUND_TRUTH_COL
from rxtract.relational.rows import uniform_sample


def with_scores(
    df: DataFrame,
    prediction_col: Column | str,
    truth_col: Column | str = GROUND_TRUTH_COL,
) -> DataFrame:
    """Score each row of a batch or streaming DataFrame.

    Adds ``predicted_set`` and ``true_set``, the counts ``tp``, ``fp`` and ``fn``, and
    ``row_precision`` and ``row_recall``, which are 0 when their denominator is 0.
    """
    entity_sets = df.withColumns(
        {
            "predicted_set": to_entity_set(prediction_col),
            "true_set": to_entity_set(truth_col),
        }
    )
    return entity_sets.selectExpr(
        "*", "size(array_intersect(predicted_set, true_set)) AS tp"
    ).selectExpr(
        "*",
        "size(predicted_set) - tp AS fp",
        "size(true_set) - tp AS fn",
        "tp / greatest(size(predicted_set), 1) AS row_precision",
        "tp / greatest(size(true_set), 1) AS row_recall",
    )


def false_positives() -> Column:
    """Return a scored row's predicted entities that are not in the ground truth."""
    return array_except("predicted_set", "true_set")


def false_negatives() -> Column:
    """Return a scored row's ground-truth entities that were not predicted."""
    return array_except("true_set", "predicted_set")


def macro_score_aggs() -> list[Column]:
    """Return the ``macro_precision`` and ``macro_recall`` aggregate expressions for scored rows."""
    return [
        avg("row_precision").alias("macro_precision"),
        avg("row_recall").alias("macro_recall"),
    ]


def compute_macro_scores(scored: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and macro-averaged precision and recall."""
    return scored.agg(count("*").alias("row_count"), *macro_score_aggs())


def explode_entity_matches(scored: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each row's predicted and true entities, flagging ``in_prediction`` and ``in_truth``."""
    entities = scored.withColumn(
        "entity", explode(array_union("predicted_set", "true_set"))
    )
    return entities.select(
        *extra_cols,
        "entity",
        array_contains("predicted_set", col("entity")).alias("in_prediction"),
        array_contains("true_set", col("entity")).alias("in_truth"),
    )


def estimate_macro_scores(
    df: DataFrame, id_col: str, prediction_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Estimate macro scores from a uniform sample, scoring only the sampled rows."""
    row_count = df.count()
    sample = uniform_sample(
        df.select(id_col, prediction_col, GROUND_TRUTH_COL),
        id_col,
        sample_size,
        row_count,
        seed,
    )
    return with_scores(sample, prediction_col).agg(
        lit(row_count).cast("bigint").alias("row_count"),
        count("*").alias("sample_count"),
        avg("row_precision").alias("est_precision"),
        avg("row_recall").alias("est_recall"),
    )
