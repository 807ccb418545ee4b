"""Search and compare runs by their logged values, using the latest value for each key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    max_by,
    struct,
    when,
    zeroifnull,
)

from rxtract.functions.metrics import f1, finite_or_null, format_score
from rxtract.names import ACTIVE, BASELINE_RUN
from rxtract.relational.joins import deterministic_salt, with_group_aggregates

PARAM, METRIC, TEXT = "param", "metric", "text"
WRITE_ORDER = ["logged_at", "log_id"]

SCORES = {"run_precision": (METRIC, "precision"), "run_recall": (METRIC, "recall")}
HYPERPARAMETERS = {
    name: (PARAM, name) for name in ("model", "learning_rate", "training_duration")
}


def is_active() -> Column:
    """Return a predicate that matches active runs."""
    return col("lifecycle") == ACTIVE


def run_values(logs: DataFrame, **log_keys: tuple[str, str]) -> DataFrame:
    """Pivot logs to one row per run, with a column for each requested ``(log_kind, log_key)``.

    A metric is null if its latest value is NaN or infinite; there is no fallback to earlier values.
    """

    def latest_value(kind: str, key: str) -> Column:
        matches_key = (col("log_kind") == kind) & (col("log_key") == key)
        value = finite_or_null("value_num") if kind == METRIC else col("value_text")
        return max_by(value, when(matches_key, struct(*WRITE_ORDER)))

    filtered_logs = logs.filter(
        col("log_key").isin([key for _, key in log_keys.values()])
    )
    return filtered_logs.groupBy("run_id").agg(
        *[latest_value(kind, key).alias(name) for name, (kind, key) in log_keys.items()]
    )


def search(runs: DataFrame, logs: DataFrame, **log_keys: tuple[str, str]) -> DataFrame:
    """Return active runs with the requested values as columns, null where nothing was logged."""
    active_runs = runs.filter(is_active()).select(
        "run_id", "experiment", "run_name", "started_at"
    )
    return active_runs.join(run_values(logs, **log_keys), "run_id", "left")


def compare_with_baselines(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute each scored run's gains over the latest scored ``baseline`` run in its experiment."""
    scored_runs = search(runs, logs, **SCORES).dropna(subset=list(SCORES))
    baseline_candidate = when(
        col("run_name") == BASELINE_RUN, struct("started_at", "run_id", *SCORES)
    )
    runs_with_baseline = with_group_aggregates(
        scored_runs,
        ["experiment"],
        deterministic_salt("run_id"),
        baseline=(F.max, baseline_candidate),
    )
    return runs_with_baseline.select(
        "experiment",
        "run_id",
        "run_name",
        *SCORES,
        col("baseline.run_id").alias("baseline_run_id"),
        (col("run_precision") - col("baseline.run_precision")).alias("precision_gain"),
        (col("run_recall") - col("baseline.run_recall")).alias("recall_gain"),
        format_score("run_precision").alias("precision_label"),
        format_score("run_recall").alias("recall_label"),
    )


def compare_hyperparameters(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return mean scores and the run with the best F1 for each hyperparameter combination."""
    scored_runs = search(runs, logs, **HYPERPARAMETERS, **SCORES).dropna(
        subset=[*HYPERPARAMETERS, *SCORES]
    )
    return (
        scored_runs.withColumn("f1", f1("run_precision", "run_recall"))
        .groupBy(*HYPERPARAMETERS)
        .agg(
            count("*").alias("run_count"),
            count_distinct("experiment").alias("experiment_count"),
            avg("run_precision").alias("mean_precision"),
            avg("run_recall").alias("mean_recall"),
            avg("f1").alias("mean_f1"),
            F.max("f1").alias("best_f1"),
            F.min(struct(-col("f1"), "run_id"))["run_id"].alias("best_run_id"),
        )
    )


def with_visible_logs(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Add ``visible_log_count``: the distinct log entry count for active runs, otherwise 0."""
    log_counts = logs.groupBy("run_id").agg(count_distinct("log_id").alias("writes"))
    visible_count = zeroifnull(when(is_active(), col("writes")))
    return runs.join(log_counts, "run_id", "left").select(
        *runs.columns, visible_count.alias("visible_log_count")
    )
