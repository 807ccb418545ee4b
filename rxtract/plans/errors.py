"""Jobs for entity-level error analysis."""

from pyspark.sql import DataFrame, SparkSession

from rxtract.names import STORED_PREDICTION_COL
from rxtract.operators import errors, spelling
from rxtract.operators.predictions import scored_predictions
from rxtract.operators.scoring import with_scores
from rxtract.sources.dataset import Dataset


def entity_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored baseline's precision and recall per entity."""
    results = Dataset(spark, data_dir).stored_results
    return errors.compute_entity_scores(with_scores(results, STORED_PREDICTION_COL))


def false_positive_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each false positive in the stored baseline by cause.

    Possible causes are a blank value; a quoted, partial or misspelled ground-truth entity; other
    text copied from the sentence; or a hallucination.
    """
    results = Dataset(spark, data_dir).stored_results
    return errors.classify_false_positives(
        with_scores(results, STORED_PREDICTION_COL), "result_id"
    )


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored baseline entities linked by single edits and choose canonical spellings."""
    results = Dataset(spark, data_dir).stored_results
    return spelling.group_spelling_variants(with_scores(results, STORED_PREDICTION_COL))


def top_errors_by_endpoint(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """List each model's most frequent false negatives and false positives."""
    dataset = Dataset(spark, data_dir)
    scored = scored_predictions(
        dataset.replies, dataset.endpoints, dataset.eval_examples
    )
    return errors.get_top_errors(scored, limit)


def mention_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether models list only entities from the sentence, in order, as the prompt requires."""
    dataset = Dataset(spark, data_dir)
    return errors.check_mention_order(
        scored_predictions(dataset.replies, dataset.endpoints, dataset.examples())
    )


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's distinct predicted entity count; high counts suggest hallucinations."""
    dataset = Dataset(spark, data_dir)
    return errors.estimate_vocabulary_sizes(dataset.replies, dataset.endpoints)


def approx_frequent_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent false positives of untuned models across the full request log."""
    dataset = Dataset(spark, data_dir)
    return errors.find_frequent_false_positives(
        dataset.replies, dataset.endpoints, dataset.examples()
    )
