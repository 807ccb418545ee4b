"""Shared storage utilities for data that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rxtract-"))
    return spark.sparkContext.getCheckpointDir()


class StoragePath:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def touch(self) -> None:
        """Create an empty file if the path does not exist."""
        self._files.createNewFile(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a folder."""
        return self._files.isDirectory(self._path)

    def children(self, pattern: str = "*") -> list[str]:
        """Return sorted child names matching a glob pattern, or ``[]`` if this is not a folder."""
        if not self.is_folder():
            return []
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        entries = self._files.listStatus(self._path, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def file_count(self) -> int:
        """Count files recursively, excluding top-level marker files such as ``_SUCCESS``."""
        return self._files.getContentSummary(self._path).getFileCount() - len(
            self.children("_*")
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()


class ManagedFolder(StoragePath):
    """A new, uniquely named folder. The library only ever deletes folders of this type."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.location = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion on application exit. It must already exist."""
        self._files.deleteOnExit(self._path)


class DoubleBufferedFolder:
    """A folder that alternates writes between two subfolders so that one is always complete.

    The previous version is retained for in-flight readers, and older versions are overwritten. A
    subfolder is committed once it contains a version marker file.
    """

    _SUBFOLDERS = ("even", "odd")
    _MARK = "_version_"

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark, self._home = spark, base_path

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        folders = (
            StoragePath(self._spark, f"{self._home}/{name}")
            for name in self._SUBFOLDERS
        )
        markers = [
            child for folder in folders for child in folder.children(f"{self._MARK}*")
        ]
        return max(
            (int(marker.removeprefix(self._MARK)) for marker in markers), default=0
        )

    def current(self) -> str | None:
        """Return the current version's subfolder, or None if nothing has been committed."""
        version = self.version()
        return self._subfolder(version) if version else None

    def replace(self, writer: DataFrameWriter) -> str:
        """Write the next version as Parquet, and return its subfolder."""
        version = self.version() + 1
        folder = self._subfolder(version)
        writer.parquet(folder, mode="overwrite")
        StoragePath(self._spark, f"{folder}/{self._MARK}{version}").touch()
        return folder

    def _subfolder(self, version: int) -> str:
        return f"{self._home}/{self._SUBFOLDERS[version % 2]}"


class Scratch:
    """Temporary storage for intermediate results in the shared folder.

    Results are deleted when the ``with`` block exits, or on application exit if this is not used
    as a context manager. ``options`` are passed to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, **options: object):
        self._spark, self._options = spark, options
        self._folders: list[ManagedFolder] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._folders:
            folder.remove()

    def folder(self) -> ManagedFolder:
        """Allocate a unique scratch path in the shared folder."""
        folder = ManagedFolder(self._spark, f"{get_shared_folder(self._spark)}/scratch")
        self._folders.append(folder)
        return folder

    def save(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write the DataFrame to Parquet and read it back.

        This computes it once, truncates its lineage, and gives Spark accurate size statistics for
        choosing between a broadcast join and a shuffle join.
        """
        folder = self.folder()
        df.write.options(**self._options).partitionBy(*partition_by).parquet(
            folder.location
        )
        folder.remove_at_exit()
        return self._spark.read.schema(df.schema).parquet(folder.location)


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and store it in the shared folder until the application exits."""
    return Scratch(df.sparkSession).save(df)
