"""Experiment tracking: start runs in a workspace and log values to them."""

import itertools
import secrets
import time
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from rxtract.names import ACTIVE, DELETED
from rxtract.operators.scoring import macro_score_aggs
from rxtract.sources.workspace import Workspace
from rxtract.tracking.losses import (
    EVAL_LOSS,
    TRAIN_LOSS,
    filter_loss_logs,
    get_latest_loss_per_step,
)
from rxtract.tracking.records import LOGS, RUNS, append_records, now, read_records
from rxtract.tracking.runs import METRIC, PARAM, TEXT, is_active, search

# Maps :meth:`Tracker.search` output columns to the log keys produced by :func:`evaluation`.
EVALUATION_LOG_KEYS = {
    "example_count": (METRIC, "example_count"),
    "macro_precision": (METRIC, "precision"),
    "macro_recall": (METRIC, "recall"),
}


class LogEntry(NamedTuple):
    """A single parameter, metric or text artifact to log."""

    log_kind: str
    log_key: str
    step: int | None = None
    value_num: float | None = None
    value_text: str | None = None


def build_param_entries(**params: object) -> list[LogEntry]:
    """Build log entries for run parameters."""
    return [
        LogEntry(PARAM, k, value_text=None if v is None else str(v))
        for k, v in params.items()
    ]


def build_metric_entries(step: int = 0, **metrics: float | None) -> list[LogEntry]:
    """Build log entries for metrics recorded at a training step or after training."""
    return [
        LogEntry(METRIC, k, step, None if v is None else float(v))
        for k, v in metrics.items()
    ]


def texts(files: Mapping[str, str | None]) -> list[LogEntry]:
    """Build log entries for a run's text artifacts, such as its prompt."""
    return [LogEntry(TEXT, name, value_text=text) for name, text in files.items()]


def evaluation(scored: DataFrame, **more: Column) -> list[LogEntry]:
    """Build metric entries for the row count, macro scores and extra aggregates in ``more``."""
    keys = ["example_count", "precision", "recall", *more]
    values = scored.agg(count("*"), *macro_score_aggs(), *more.values()).first()
    return build_metric_entries(**dict(zip(keys, values, strict=True)))


class Tracker:
    """Tracks the runs in a workspace and their logged values."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace

    @property
    def runs(self) -> DataFrame:
        """All runs, including soft-deleted ones."""
        return read_records(self._workspace, RUNS)

    @property
    def logs(self) -> DataFrame:
        """The full history of log entries."""
        return read_records(self._workspace, LOGS)

    def import_runs(self, runs: DataFrame) -> None:
        """Seed the runs table with a copy of ``runs``, unless the table already exists."""
        self._workspace.create_if_missing(RUNS, runs)

    def reset_experiment(self, experiment: str) -> None:
        """Soft-delete the experiment's runs, skipping the write if all are already deleted."""
        should_delete = (col("experiment") == experiment) & (
            col("lifecycle") != DELETED
        )
        runs = self.runs
        if not runs.filter(should_delete).isEmpty():
            lifecycle = when(should_delete, DELETED).otherwise(col("lifecycle"))
            self._workspace.overwrite(RUNS, runs.withColumn("lifecycle", lifecycle))

    def start_run(
        self, experiment: str, run_name: str, base_model: str | None = None
    ) -> int:
        """Create an active run and return its ID."""
        return self._start(experiment, [run_name], base_model)[run_name]

    def open_runs(self, experiment: str, *run_names: str) -> list[int]:
        """Return the latest active run ID for each name, starting a run where none exists."""
        run_ids = {}
        if self._workspace.exists(RUNS):
            condition = (col("experiment") == experiment) & col("run_name").isin(
                *run_names
            )
            by_name = self.runs.filter(is_active() & condition).groupBy("run_name")
            run_ids = dict(
                by_name.agg(F.max(struct("started_at", "run_id"))["run_id"]).collect()
            )
        missing_names = [name for name in run_names if name not in run_ids]
        if missing_names:
            run_ids |= self._start(experiment, missing_names, None)
        return [run_ids[name] for name in run_names]

    def log(self, entries_by_run: Mapping[int, Iterable[LogEntry]]) -> None:
        """Append the entries in a single write. They supersede earlier values for the same keys."""
        log_ids = itertools.count(time.time_ns())
        logged_at = now()
        rows = [
            (next(log_ids), run_id, logged_at, *entry)
            for run_id, entries in entries_by_run.items()
            for entry in entries
        ]
        append_records(self._workspace, LOGS, rows)

    def has_logged(self, run_id: int, key: str) -> bool:
        """Return whether the run has a log entry for ``key``."""
        condition = (col("run_id") == run_id) & (col("log_key") == key)
        return (
            self._workspace.exists(LOGS) and not self.logs.filter(condition).isEmpty()
        )

    def search(self, experiment: str, **log_keys: tuple[str, str]) -> DataFrame:
        """Return the experiment's active runs, with a column per ``(log_kind, log_key)`` given."""
        return search(
            self.runs.filter(col("experiment") == experiment), self.logs, **log_keys
        )

    def loss_curves(self, run_id: int) -> DataFrame:
        """Return the run's training and evaluation loss for each ``epoch``."""
        loss_logs = filter_loss_logs(
            self.logs.filter(col("run_id") == run_id), TRAIN_LOSS, EVAL_LOSS
        )
        by_epoch = get_latest_loss_per_step(loss_logs).groupBy(
            col("step").alias("epoch")
        )
        return by_epoch.pivot("log_key", [TRAIN_LOSS, EVAL_LOSS]).max("value_num")

    def _start(
        self, experiment: str, names: list[str], base_model: str | None
    ) -> dict[str, int]:
        # Random IDs avoid a table lookup. Use 63 bits so they fit in a positive bigint.
        run_ids = {name: secrets.randbits(63) for name in names}
        rows = [
            (run_ids[name], experiment, name, base_model, None, now(), ACTIVE)
            for name in run_ids
        ]
        append_records(self._workspace, RUNS, rows)
        return run_ids
