"""Derive the status, failures and duration of training runs from their progress events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from rxtract.functions.times import seconds_between

# Run lifecycle event types, and the pattern that identifies failure event types.
STARTED, COMPLETED = "STARTED", "COMPLETED"
FAILURE_PATTERN = "FAILED|EXCEPTION"


def compute_run_statuses(events_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute each run's ``status``, last event and first failure from batch or streaming events.

    A run with any failure is ``failed``. Otherwise it is ``completed`` if its last event by event
    time is ``COMPLETED``, and ``waiting`` if not. Duplicates and arrival order have no effect.
    """
    event = struct("event_time", "event_id", "event_type")
    last_event = F.max(event)
    first_failure = F.min(when(_is_failure(), event))
    status = (
        when(first_failure.isNotNull(), "failed")
        .when(last_event["event_type"] == COMPLETED, "completed")
        .otherwise("waiting")
    )
    return events_df.groupBy("run_id").agg(
        status.alias("status"),
        *extra_aggregates,
        last_event["event_type"].alias("last_event_type"),
        last_event["event_time"].alias("last_event_time"),
        first_failure["event_type"].alias("failure_type"),
    )


def compute_run_statuses_with_counts(events_df: DataFrame) -> DataFrame:
    """Return :func:`compute_run_statuses` with each run's distinct event count."""
    distinct_df = events_df.select(
        "event_id", "run_id", "event_time", "event_type"
    ).distinct()
    return compute_run_statuses(distinct_df, count("*").alias("event_count"))


def get_first_failures(events_df: DataFrame) -> DataFrame:
    """Return the earliest failure event of each failed run, including its full ``detail``."""
    event = struct("event_time", "event_id", "event_type", "detail")
    first_failures_df = (
        events_df.filter(_is_failure())
        .groupBy("run_id")
        .agg(F.min(event).alias("first"))
    )
    fields = [
        f"first.{name}" for name in ("event_id", "event_time", "event_type", "detail")
    ]
    return first_failures_df.select("run_id", *fields)


def compute_run_durations(events_df: DataFrame, timeout_seconds: int) -> DataFrame:
    """Compute each run's queue time and total time, and whether it exceeds ``timeout_seconds``."""
    event_time = col("event_time")
    event_type = col("event_type")
    created_at = F.min(event_time)
    started_at = F.min(when(event_type == STARTED, event_time))
    ended_at = F.min(when((event_type == COMPLETED) | _is_failure(), event_time))
    elapsed_seconds = seconds_between(created_at, coalesce(ended_at, F.max(event_time)))
    return events_df.groupBy("run_id").agg(
        created_at.alias("created_at"),
        ended_at.alias("ended_at"),
        seconds_between(created_at, started_at).alias("queue_seconds"),
        seconds_between(created_at, ended_at).alias("total_seconds"),
        (elapsed_seconds > timeout_seconds).alias("over_wait_limit"),
    )


def _is_failure() -> Column:
    return col("event_type").rlike(FAILURE_PATTERN)
