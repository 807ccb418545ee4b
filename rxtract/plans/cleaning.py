"""Jobs that parse raw replies into entity lists and evaluate parsing quality."""

from pyspark.sql import DataFrame, SparkSession

from rxtract.operators import replies
from rxtract.sources.dataset import Dataset


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse replies in the exact format ``[a, b]``; malformed replies yield no items."""
    return replies.cleaned_replies(Dataset(spark, data_dir).replies, "strict")


def clean_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bracketed reply on commas, falling back to whitespace, and remove apostrophes."""
    return replies.cleaned_replies(Dataset(spark, data_dir).replies, "tolerant")


def clean_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reply as a Python list or tuple literal; invalid literals yield no items."""
    return replies.cleaned_replies(Dataset(spark, data_dir).replies, "literal")


def extract_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first JSON array from each reply, ignoring any surrounding text."""
    return replies.cleaned_replies(Dataset(spark, data_dir).replies, "json")


def reply_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each endpoint follows the requested list format and how it deviates."""
    return replies.profile_reply_formats(Dataset(spark, data_dir).replies)


def cleaner_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scores of all four cleaners on each endpoint's latest replies."""
    dataset = Dataset(spark, data_dir)
    return replies.compute_scores_by_cleaner(dataset.replies, dataset.eval_examples)
