"""Jobs that score the stored baseline results."""

from pyspark.sql import DataFrame, SparkSession

from rxtract.functions.cleaning import literal_list
from rxtract.names import (
    STORED_PREDICTION_COL,
    GROUND_TRUTH_COL,
    TUNED_ENDPOINT,
    TUNED_PREDICTION_COL,
)
from rxtract.operators import scoring
from rxtract.operators.predictions import with_latest_reply
from rxtract.sources.dataset import Dataset


def row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute set-based precision and recall per result, ignoring case, order and duplicates."""
    scored_df = _load_scored_results(spark, data_dir)
    return scored_df.select(
        "result_id", "tp", "fp", "fn", "row_precision", "row_recall"
    )


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's macro precision and recall as unweighted means over its results."""
    return scoring.compute_macro_scores(_load_scored_results(spark, data_dir))


def entity_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored result's entities as true positives, false positives or false negatives."""
    return scoring.explode_entity_matches(
        _load_scored_results(spark, data_dir), "result_id"
    )


def sampled_evaluation(
    spark: SparkSession, data_dir: str, *, size: int = 2_000, seed: int = 0
) -> DataFrame:
    """Estimate the baseline's macro scores from a reproducible random sample of its results."""
    results_df = Dataset(spark, data_dir).stored_results
    return scoring.estimate_macro_scores(
        results_df, "result_id", STORED_PREDICTION_COL, size, seed
    )


def side_by_side(
    spark: SparkSession, data_dir: str, *, endpoint: str = TUNED_ENDPOINT
) -> DataFrame:
    """Return each result's ground truth, baseline prediction and latest tuned-model prediction."""
    dataset = Dataset(spark, data_dir)
    tuned_prediction = literal_list("reply").alias(TUNED_PREDICTION_COL)
    results_df = with_latest_reply(
        dataset.stored_results, "result_id", dataset.replies, endpoint
    )
    return results_df.select(
        "result_id",
        "sentence",
        GROUND_TRUTH_COL,
        STORED_PREDICTION_COL,
        tuned_prediction,
    )


def _load_scored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.with_scores(
        Dataset(spark, data_dir).stored_results, STORED_PREDICTION_COL
    )
