"""Streaming jobs that monitor training runs, removing the need to poll them."""

from pyspark.sql import DataFrame

from rxtract.sources.workspace import Workspace
from rxtract.streaming.running import StreamJob
from rxtract.streaming.sinks import UpsertSink
from rxtract.tracking import losses
from rxtract.tracking.events import compute_run_statuses

_PROGRESS_SQL = """
    SELECT run_id, log_key, int(sum(step_count)) AS step_count,
        max(last_step) AS last_step, max_by(last_loss, stretch) AS last_loss,
        min_by(best_step, (best_loss, stretch)) FILTER (WHERE best_step IS NOT NULL) AS best_step,
        min(best_loss) AS best_loss
    FROM {stretches} GROUP BY run_id, log_key"""


class RunStatuses:
    """The status of each run: failed, completed or waiting. The state holds one row per run."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._table = UpsertSink(workspace, "run_status", ["run_id"])

    def job(self, events_df: DataFrame) -> StreamJob:
        """Build the streaming job that consumes run events."""
        statuses_df = compute_run_statuses(events_df).drop("failure_type")
        return StreamJob(
            self._workspace, "run_status", statuses_df, self._table.upsert, "update"
        )

    def read(self) -> DataFrame:
        """Return the current status of each run."""
        return self._table.read()


class TrainingProgress:
    """The last and best step of each run's loss curves, exposed as the ``training_progress`` view.

    The state and the stored table have one row per segment of consecutive steps; a typical curve
    fits in one segment. A batch upserts the rows that it changes and reads no others, and row size
    stays bounded regardless of run length.
    """

    _NAME, _STRETCHES = "training_progress", "training_progress_stretches"

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._table = UpsertSink(
            workspace, self._STRETCHES, [*losses.CURVE_KEY, "stretch"]
        )

    def job(self, logs_df: DataFrame) -> StreamJob:
        """Build the streaming job that consumes run logs."""
        loss_logs_df = losses.filter_loss_logs(
            logs_df, losses.TRAIN_LOSS, losses.EVAL_LOSS
        )
        segments_df = losses.aggregate_curve_segments(loss_logs_df)
        return StreamJob(
            self._workspace, self._NAME, segments_df, self._upsert, "update"
        )

    def read(self) -> DataFrame:
        """Return the current progress of each loss curve."""
        self._publish()
        return self._workspace.read(self._NAME)

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(updates_df, batch_id)
        self._publish()

    def _publish(self) -> None:
        self._table.publish()
        segments_view = self._workspace.qualified(self._STRETCHES)
        self._workspace.create_view(
            self._NAME, _PROGRESS_SQL.format(stretches=segments_view)
        )
