"""An incrementally updated table of each run's latest logged values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from rxtract.relational.rows import get_latest_per_key
from rxtract.sources.partitioned import NUM_PARTITIONS, PartitionedTable
from rxtract.sources.workspace import Workspace
from rxtract.tracking.runs import WRITE_ORDER

_KEYS = ["run_id", "log_kind", "log_key"]
_VALUE_COLS = ["step", "value_num", "value_text"]


class RunValues:
    """The latest value and write count for each log key, exposed as ``run_values``.

    A separate table stores all log ids so that duplicates are counted once. Both tables are
    partitioned by run and both upserts are idempotent, so an interrupted load is safe to retry.
    """

    def __init__(self, workspace: Workspace, num_partitions: int = NUM_PARTITIONS):
        self._ids = PartitionedTable(
            workspace, "run_write_ids", ["run_id"], num_partitions
        )
        self._values = PartitionedTable(
            workspace, "run_values", ["run_id"], num_partitions
        )

    def merge(self, logs_df: DataFrame) -> None:
        """Upsert a batch of log rows, reading and writing only the affected partitions."""
        affected_partitions = self._ids.upsert(
            logs_df.select(*_KEYS, "log_id"), lambda df: df.distinct()
        )
        counts_df = (
            self._ids.read(affected_partitions)
            .groupBy(_KEYS)
            .agg(count("*").alias("write_count"))
        )
        latest_df = get_latest_per_key(
            logs_df.select(*_KEYS, *_VALUE_COLS, *WRITE_ORDER), _KEYS, WRITE_ORDER
        )
        self._values.upsert(latest_df.join(counts_df, _KEYS), _merge_values)

    def read(self) -> DataFrame:
        """Return the current values for each run."""
        return self._values.read().drop("log_id")


def _merge_values(values: DataFrame) -> DataFrame:
    merged_df = values.groupBy(_KEYS).agg(
        F.max(struct(*WRITE_ORDER, *_VALUE_COLS)).alias("last"),
        F.max("write_count").alias("write_count"),
    )
    return merged_df.select(*_KEYS, "last.*", "write_count")
