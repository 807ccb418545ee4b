"""Jobs for experiment runs, run logs and run events."""

from pyspark.sql import DataFrame, SparkSession

from rxtract.names import COMPARISON_EXPERIMENT, SECOND_LOAD_START
from rxtract.relational.rows import split_at_timestamp
from rxtract.sources.dataset import Dataset
from rxtract.sources.partitioned import NUM_PARTITIONS
from rxtract.sources.workspace import Workspace
from rxtract.tracking import events, losses, runs
from rxtract.tracking.current_values import RunValues
from rxtract.tracking.tracker import Tracker


def log_run_values(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    second_load_from: str = SECOND_LOAD_START,
    partitions: int = NUM_PARTITIONS,
) -> DataFrame:
    """Upsert the run logs into a table of each run's current values (last write wins).

    The logs are merged in two batches, split on ``logged_at``. Batches may arrive out of order,
    overlap or be replayed after an interruption. Each batch rewrites only the affected partitions.
    """
    run_values = RunValues(Workspace(spark, namespace), partitions)
    for batch_df in split_at_timestamp(
        Dataset(spark, data_dir).table("run_logs"), "logged_at", second_load_from
    ):
        run_values.merge(batch_df)
    return run_values.read()


def search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active runs of all experiments with their model, precision and recall."""
    dataset = Dataset(spark, data_dir)
    log_fields = {"model": (runs.PARAM, "model"), **runs.SCORES}
    return runs.search(
        dataset.table("experiment_runs"), dataset.table("run_logs"), **log_fields
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every scored run with its experiment's baseline and add chart labels."""
    dataset = Dataset(spark, data_dir)
    return runs.compare_with_baselines(
        dataset.table("experiment_runs"), dataset.table("run_logs")
    )


def hyperparameter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model, learning rate and duration settings, and report the best run for each."""
    dataset = Dataset(spark, data_dir)
    return runs.compare_hyperparameters(
        dataset.table("experiment_runs"), dataset.table("run_logs")
    )


def reset_experiment(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    experiment: str = COMPARISON_EXPERIMENT,
    resets: int = 2,
) -> DataFrame:
    """Soft-delete every run of an experiment in the namespace's copy of the run table.

    The reset is applied ``resets`` times and is idempotent. Returns all runs with the number of
    logged values that remain visible.
    """
    dataset = Dataset(spark, data_dir)
    tracker = Tracker(Workspace(spark, namespace))
    tracker.import_runs(dataset.table("experiment_runs"))
    for _ in range(resets):
        tracker.reset_experiment(experiment)
    runs_df = tracker.runs.select("run_id", "experiment", "run_name", "lifecycle")
    return runs.with_visible_logs(runs_df, dataset.table("run_logs"))


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every training run: failed, completed or still waiting."""
    return events.compute_run_statuses_with_counts(
        Dataset(spark, data_dir).table("run_events")
    )


def run_failure_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failure event of each failed training run, with full details."""
    return events.get_first_failures(Dataset(spark, data_dir).table("run_events"))


def run_durations(
    spark: SparkSession, data_dir: str, *, wait_seconds: int = 3_000
) -> DataFrame:
    """Compute queue and run times, and flag runs that exceed the ``wait_seconds`` timeout."""
    return events.compute_run_durations(
        Dataset(spark, data_dir).table("run_events"), wait_seconds
    )


def training_plateau(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Find the epoch where each run's evaluation loss plateaus and it could have stopped early."""
    return losses.find_plateaus(Dataset(spark, data_dir).table("run_logs"), tolerance)
