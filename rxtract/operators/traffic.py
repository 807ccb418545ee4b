"""Latency, throughput, cost and idle-time metrics for serving endpoints, from the request log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from rxtract.functions.times import (
    MICROS_PER_SECOND,
    seconds_between,
    time_bucket,
    to_utc_date,
    truncate_to_utc_minute,
)
from rxtract.names import STATUS_THROTTLED
from rxtract.operators.predictions import (
    deduplicate_calls,
    scored_predictions,
    is_successful,
)
from rxtract.relational.ordering import exact_percentiles
from rxtract.relational.settings import with_setting
from rxtract.sources.storage import materialize

_DAILY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def compare_latencies(replies: DataFrame, baseline: str) -> DataFrame:
    """Compute calls, failures, exact latency stats and speedup over ``baseline`` per endpoint."""
    latency = when(_has_valid_latency(), col("latency_ms")).alias("latency")
    histogram = materialize(
        deduplicate_calls(replies, "endpoint_name", "status_code", latency)
        .groupBy("endpoint_name", "latency")
        .agg(count("*").alias("calls"), count_if(~is_successful()).alias("failures"))
    )
    has_latency = col("latency").isNotNull()
    timed_count = F.sum(when(has_latency, col("calls")).otherwise(0))
    mean_latency = try_divide(
        F.sum(col("latency").cast("double") * col("calls")), timed_count
    )
    totals = histogram.groupBy("endpoint_name").agg(
        F.sum("calls").alias("call_count"),
        F.sum("failures").alias("failed_count"),
        timed_count.alias("timed_count"),
        mean_latency.alias("mean_ms"),
    )
    percentiles = exact_percentiles(
        histogram.filter(has_latency),
        ["endpoint_name"],
        value="latency",
        weight="calls",
        percents={"median_ms": 50, "p95_ms": 95},
    )
    baseline_mean = (
        histogram.filter(col("endpoint_name") == baseline).agg(mean_latency).scalar()
    )
    return totals.join(percentiles, "endpoint_name", "left").withColumn(
        "speedup", try_divide(baseline_mean, "mean_ms")
    )


def estimate_daily_latency(replies: DataFrame) -> DataFrame:
    """Count calls with a valid latency and estimate latency quantiles per endpoint and UTC day."""
    day = to_utc_date("requested_at").alias("request_day")
    approx_quantiles = percentile_approx(
        "latency_ms", list(_DAILY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        deduplicate_calls(
            replies.filter(_has_valid_latency()), "endpoint_name", day, "latency_ms"
        )
        .groupBy("endpoint_name", "request_day")
        .agg(
            count("*").alias("timed_count"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(_DAILY_QUANTILES)
            ],
        )
    )


def compute_throughput_by_minute(replies: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Compute calls, throttled calls, tokens and rate-limit utilization per endpoint and minute."""
    minute = truncate_to_utc_minute("requested_at").alias("minute_start")
    throughput = (
        deduplicate_calls(
            replies, "endpoint_name", minute, "status_code", _total_tokens()
        )
        .groupBy("endpoint_name", "minute_start")
        .agg(
            count("*").alias("call_count"),
            count_if(col("status_code") == STATUS_THROTTLED).alias("throttled_count"),
            F.sum("tokens").alias("token_count"),
            (F.sum("tokens") / 60).alias("tokens_per_s"),
        )
    )
    rate_limit = col("max_tokens_per_s")
    utilization = when(rate_limit > 0, col("tokens_per_s") / rate_limit)
    return with_setting(
        throughput, endpoints, "endpoint_name", "max_tokens_per_s", keep_unlisted=True
    ).select(*throughput.columns, utilization.alias("utilization"))


def compute_token_costs(
    replies: DataFrame, endpoints: DataFrame, examples: DataFrame
) -> DataFrame:
    """Compute token usage per true positive for each endpoint's latest predictions."""
    return (
        scored_predictions(replies, endpoints, examples, _total_tokens())
        .groupBy("endpoint_name")
        .agg(
            count("*").alias("example_count"),
            F.sum("tp").alias("found_count"),
            F.sum("tokens").alias("token_count"),
            try_divide(F.sum("tokens"), F.sum("tp")).alias("tokens_per_found_name"),
        )
    )


def sessionize_calls(replies: DataFrame, idle_seconds: int) -> DataFrame:
    """Group each endpoint's calls into sessions separated by gaps longer than ``idle_seconds``.

    Within a time bucket of that length, only the first call can start a session. Calls are
    therefore pre-aggregated by start time, so the window functions process one row per bucket.
    """
    start_time = col("requested_at")
    duration_micros = greatest("latency_ms", lit(0)).cast("bigint") * (
        MICROS_PER_SECOND // 1000
    )
    buckets = (
        deduplicate_calls(replies, "endpoint_name", start_time, "latency_ms")
        .groupBy("endpoint_name", time_bucket(start_time, idle_seconds).alias("slot"))
        .agg(
            F.min(start_time).alias("start"),
            F.max(timestamp_micros(unix_micros(start_time) + duration_micros)).alias(
                "end"
            ),
            count("*").alias("calls"),
        )
    )
    endpoint_window = Window.partitionBy("endpoint_name").orderBy("slot")
    max_previous_end = F.max("end").over(
        endpoint_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = seconds_between(max_previous_end, "start")
    return (
        buckets.withColumn("pause", when(gap_seconds > idle_seconds, gap_seconds))
        .withColumn("period", count("pause").over(endpoint_window))
        .groupBy("endpoint_name", "period")
        .agg(
            F.min("start").alias("period_start"),
            F.max("end").alias("period_end"),
            F.sum("calls").alias("call_count"),
            F.max("pause").alias("idle_seconds_before"),
        )
        .drop("period")
    )


def _total_tokens() -> Column:
    total = zeroifnull("input_tokens").cast("bigint") + zeroifnull("output_tokens")
    return total.alias("tokens")


def _has_valid_latency() -> Column:
    return is_successful() & (col("latency_ms") >= 0)
