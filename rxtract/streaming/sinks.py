"""Idempotent table sinks for streaming micro-batches.

After a restart, Spark replays the uncommitted batch with the same id. Rows are stored with their
batch id so that a replay can identify what the previous attempt already wrote.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from rxtract.relational.rows import get_latest_per_key
from rxtract.sources.workspace import Workspace

BATCH_ID_COL = "batch_id"


class AppendSink:
    """A sink that appends each row exactly once. ``keys`` uniquely identify rows within a batch."""

    def __init__(self, workspace: Workspace, name: str, keys: Sequence[str]):
        self._workspace = workspace
        self._name = name
        self._keys = list(keys)
        self._last_batch: int | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the batch, skipping rows already written by an interrupted attempt."""
        may_be_replay = self._last_batch != batch_id - 1
        self._last_batch = batch_id
        if may_be_replay and self._workspace.exists(self._name):
            existing_df = self._workspace.read(self._name).filter(
                col(BATCH_ID_COL) == batch_id
            )
            df = df.join(existing_df, self._keys, "left_anti")
        self._workspace.append(self._name, _with_batch_id(df, batch_id))


class UpsertSink:
    """A merge-on-read sink that upserts rows by key. Keys must not be null.

    Parquet cannot be updated in place, and rewriting the table would make each batch cost as much
    as the whole history. Changed rows are appended to ``<name>_changes`` instead, and the view
    ``name`` returns the latest row per key. Compaction removes superseded rows every
    ``compact_every`` batches.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        compact_every: int = 100,
    ):
        self._workspace = workspace
        self._name = name
        self._keys = list(keys)
        self._changes = f"{name}_changes"
        self._compact_every = compact_every
        self._appender = AppendSink(workspace, self._changes, keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        self.publish()
        return self._workspace.read(self._name)

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the table snapshot before this batch, or None if nothing has been written."""
        if not self._workspace.exists(self._changes):
            return None
        changes_df = self._workspace.read(self._changes).filter(
            col(BATCH_ID_COL) < batch_id
        )
        return get_latest_per_key(changes_df, self._keys, [BATCH_ID_COL]).drop(
            BATCH_ID_COL
        )

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows written by this batch."""
        return (
            self._workspace.read(self._changes)
            .filter(col(BATCH_ID_COL) == batch_id)
            .drop(BATCH_ID_COL)
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key."""
        self._appender.append(df, batch_id)
        self.publish()
        if batch_id and batch_id % self._compact_every == 0:
            # This batch may still be replayed, so compaction must preserve the previous snapshot.
            snapshot_df = _with_batch_id(self.before(batch_id), batch_id - 1)
            changes_df = _with_batch_id(self.changed_in(batch_id), batch_id)
            self._workspace.overwrite(
                self._changes, snapshot_df.unionByName(changes_df)
            )

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add ``increments_df``, which may have several rows per key, to the running totals."""
        combined_df = increments_df.withColumn("arrived", lit(True))
        snapshot_df = self.before(batch_id)
        if snapshot_df is not None:
            combined_df = combined_df.unionByName(
                snapshot_df.withColumn("arrived", lit(False))
            )
        sums = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in self._keys
        ]
        totals_df = combined_df.groupBy(*self._keys).agg(
            *sums, bool_or("arrived").alias("arrived")
        )
        self.upsert(totals_df.filter("arrived").drop("arrived"), batch_id)

    def publish(self) -> None:
        """Create the view if it is missing, since the catalog may not have persisted it."""
        if self._workspace.exists(self._name):
            return
        columns = self._workspace.read(self._changes).drop(BATCH_ID_COL).columns
        select_exprs = [
            c if c in self._keys else f"max_by({c}, {BATCH_ID_COL}) AS {c}"
            for c in columns
        ]
        self._workspace.create_view(
            self._name,
            f"SELECT {', '.join(select_exprs)} FROM {self._workspace.qualified(self._changes)} "
            f"GROUP BY {', '.join(self._keys)}",
        )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID_COL, lit(batch_id).cast("bigint"))
