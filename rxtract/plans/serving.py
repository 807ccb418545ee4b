"""Jobs that monitor the serving endpoints."""

from pyspark.sql import DataFrame, SparkSession

from rxtract.names import BASELINE_ENDPOINT
from rxtract.operators import traffic
from rxtract.sources.dataset import Dataset


def processing_time_comparison(
    spark: SparkSession, data_dir: str, *, baseline: str = BASELINE_ENDPOINT
) -> DataFrame:
    """Compare the endpoints' failures and exact latencies to see if tuning made them faster."""
    return traffic.compare_latencies(Dataset(spark, data_dir).replies, baseline)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each endpoint's median and tail latency per day."""
    return traffic.estimate_daily_latency(Dataset(spark, data_dir).replies)


def endpoint_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's tokens per minute with its provisioned limit."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_throughput_by_minute(dataset.replies, dataset.endpoints)


def endpoint_token_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the endpoints' token usage per true positive on the evaluation split."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_token_costs(
        dataset.replies, dataset.endpoints, dataset.eval_examples
    )


def endpoint_active_periods(
    spark: SparkSession, data_dir: str, *, idle_minutes: int = 30
) -> DataFrame:
    """Sessionize each endpoint's calls into active periods to see when it could scale to zero."""
    return traffic.sessionize_calls(Dataset(spark, data_dir).replies, idle_minutes * 60)
