"""Jobs that compare the served models on the evaluation split.

A model's prediction for an example is its latest successful reply to the standard prompt, parsed
strictly for an untuned model and as a Python literal for a tuned one.
"""

from pyspark.sql import DataFrame, SparkSession

from rxtract.names import BASELINE_ENDPOINT, TUNED_ENDPOINT
from rxtract.operators import comparison
from rxtract.operators.predictions import scored_predictions
from rxtract.sources.dataset import Dataset


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all endpoints by macro and micro precision and recall and by exact matches."""
    dataset = Dataset(spark, data_dir)
    return comparison.compute_endpoint_scores(
        _load_scored_predictions(dataset), dataset.endpoints
    )


def prompt_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the score gain of alternative prompts over the standard prompt for untuned models."""
    dataset = Dataset(spark, data_dir)
    return comparison.compute_prompt_gains(
        dataset.replies, dataset.endpoints, dataset.eval_examples
    )


def metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's scores by sentence length and entity count, with subtotals."""
    return comparison.compute_slice_scores(
        _load_scored_predictions(Dataset(spark, data_dir))
    )


def recall_by_name_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure generalisation as recall on entities that are unseen, rare or common in training."""
    dataset = Dataset(spark, data_dir)
    return comparison.compute_recall_by_frequency(
        _load_scored_predictions(dataset), dataset.train_examples
    )


def tuning_regressions(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: str = BASELINE_ENDPOINT,
    tuned: str = TUNED_ENDPOINT,
) -> DataFrame:
    """List the examples where the tuned model regresses, with the entities it dropped or added."""
    return comparison.find_regressions(
        _load_paired_scores(Dataset(spark, data_dir), baseline, tuned)
    )


def bootstrap_gain_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: str = BASELINE_ENDPOINT,
    tuned: str = TUNED_ENDPOINT,
    resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Compute paired 95% bootstrap confidence intervals for the tuned model's gain."""
    paired_scores = _load_paired_scores(Dataset(spark, data_dir), baseline, tuned)
    return comparison.compute_gain_intervals(paired_scores, resamples, seed)


def _load_scored_predictions(dataset: Dataset) -> DataFrame:
    return scored_predictions(dataset.replies, dataset.endpoints, dataset.eval_examples)


def _load_paired_scores(dataset: Dataset, baseline: str, tuned: str) -> DataFrame:
    examples = dataset.eval_examples
    return comparison.compute_paired_scores(
        dataset.replies, dataset.endpoints, examples, baseline, tuned
    )
