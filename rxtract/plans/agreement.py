"""Jobs that analyse agreement between served models."""

from pyspark.sql import DataFrame, SparkSession

from rxtract.operators import agreement
from rxtract.operators.predictions import get_latest_predictions
from rxtract.sources.dataset import Dataset


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement on the examples that both models answered."""
    dataset = Dataset(spark, data_dir)
    return agreement.compute_pairwise_agreement(
        get_latest_predictions(dataset.replies, dataset.endpoints)
    )


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a majority-vote ensemble of all models on each evaluation example."""
    dataset = Dataset(spark, data_dir)
    predictions = get_latest_predictions(dataset.replies, dataset.endpoints)
    return agreement.compute_majority_vote(predictions, dataset.eval_examples)


def suspected_annotation_gaps(
    spark: SparkSession, data_dir: str, *, min_votes: int = 3
) -> DataFrame:
    """List drug names that most models predict but that are missing from the annotations.

    A missing annotation counts as a false positive for every model that predicts the entity, so
    these labels should be reviewed first.
    """
    dataset = Dataset(spark, data_dir)
    predictions = get_latest_predictions(dataset.replies, dataset.endpoints)
    return agreement.find_unannotated_consensus(
        predictions, dataset.examples(), min_votes
    )


def reply_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an endpoint returns the same answer to repeated requests."""
    dataset = Dataset(spark, data_dir)
    return agreement.compute_answer_stability(dataset.replies, dataset.endpoints)


def consensus_reliability(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Estimate model reliability without labels, weighting by agreement with the weighted vote."""
    dataset = Dataset(spark, data_dir)
    return agreement.compute_consensus_weights(
        get_latest_predictions(dataset.replies, dataset.endpoints), iterations
    )
