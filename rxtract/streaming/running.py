"""File sources and query startup for streaming jobs."""

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from rxtract.session import configured
from rxtract.sources.dataset import SCHEMAS, Dataset
from rxtract.sources.storage import StoragePath
from rxtract.sources.workspace import Workspace

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000

_MAX_ROWS_PER_DELIVERY = 25_000
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Late rows must not be dropped, so state never expires. It has to be stored on disk and should be
# checkpointed incrementally. Values already set on the session take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each micro-batch to the workspace.

    The checkpoint is stored under the job's name, so starting it in the same workspace resumes it.
    """

    workspace: Workspace
    name: str
    rows: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(
        self, every: str | None = None, num_partitions: int | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if ``every`` sets a trigger interval.

        ``num_partitions`` overrides the session's shuffle partitions. The count cannot change after
        the first start.
        """
        spark = self.workspace.spark
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if num_partitions:
            settings[_SHUFFLE_PARTITIONS_SETTING] = str(num_partitions)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.rows.writeStream.foreachBatch(self.write_batch).trigger(**trigger)
        # A query copies the session's settings when it starts.
        with _START_LOCK, configured(spark, settings):
            return writer.start(
                outputMode=self.output_mode,
                checkpointLocation=self.workspace.checkpoint_folder(self.name),
            )

    def drain(self) -> None:
        """Run the job and block until all available data is processed."""
        self.start().awaitTermination()


def read_input_stream(
    dataset: Dataset,
    table: str,
    workspace: Workspace,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream.

    A folder is streamed in place. A single file is split into staged files, and any rows added
    since the last call are staged incrementally. By default a batch reads a third of the files
    currently present. Long-running streams should set ``files_per_batch``.
    """
    spark = dataset.spark
    source_path = dataset.path(table)
    if not StoragePath(spark, source_path).is_folder():
        source_path = _deliveries(
            dataset.table(table), workspace, f"{table}_deliveries"
        )
    file_count = StoragePath(spark, source_path).file_count()
    max_files = files_per_batch or min(
        max(file_count // MIN_BATCHES, 1), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(source_path)


def estimate_backlog(
    dataset: Dataset, table: str, workspace: Workspace, stream_name: str
) -> DataFrame:
    """Estimate which rows of an input table a stream has yet to process, for planning its run.

    For a folder, return the rows from files no older than the stream's last batch, which may have
    to be replayed. Older files are not opened.
    """
    spark, df = dataset.spark, dataset.table(table)
    # Spark processes files oldest first and logs each one here with its batch id and timestamp.
    source_log = StoragePath(
        spark, f"{workspace.checkpoint_folder(stream_name)}/sources/0"
    )
    if not (
        source_log.exists() and StoragePath(spark, dataset.path(table)).is_folder()
    ):
        return df
    log_df = (
        spark.read.schema("batchId bigint, timestamp bigint")
        .json(source_log.absolute())
        .dropna()
    )
    last_batch_entry = log_df.orderBy(desc("batchId"), "timestamp").first()
    cutoff = timestamp_millis(
        lit(last_batch_entry.timestamp if last_batch_entry else 0)
    )
    return df.filter(col("_metadata.file_modification_time") >= cutoff)


def _deliveries(df: DataFrame, workspace: Workspace, table: str) -> str:
    if not workspace.exists(table):
        rows_per_file = min(math.ceil(df.count() / MIN_BATCHES), _MAX_ROWS_PER_DELIVERY)
        workspace.overwrite(table, df, maxRecordsPerFile=rows_per_file)
    elif not workspace.read(table).exceptAll(df).isEmpty():
        raise ValueError(
            f"rows of {table} have left the input; stream it in a new namespace"
        )
    elif not (new_rows_df := df.exceptAll(workspace.read(table))).isEmpty():
        workspace.append(table, new_rows_df)
    return workspace.folder_of(table)
