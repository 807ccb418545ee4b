"""Tables that support upserts by rewriting only the affected partitions."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from rxtract.relational.joins import deterministic_salt
from rxtract.sources.local import create_local_df
from rxtract.sources.storage import Scratch
from rxtract.sources.workspace import Workspace

NUM_PARTITIONS = 16

_MANIFEST_SCHEMA = "columns string, partitions int, copies array<int>"


class PartitionedTable:
    """A table hash-partitioned by ``keys`` and exposed through the view ``name``.

    Partition ``p`` has two folders, ``copy=2p`` and ``copy=2p+1``. An upsert overwrites the
    inactive copies, then commits them atomically with one small write to the ``<name>_current``
    manifest. An interrupted upsert therefore leaves the previous version intact. The number of
    partitions is fixed by the first upsert.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        num_partitions: int = NUM_PARTITIONS,
    ):
        self._workspace = workspace
        self._name = name
        self._keys = keys
        self._folder = workspace.fixed_folder("partitioned", name)
        self._current = f"{name}_current"
        self._columns, self._partitions, active_copies = None, num_partitions, []
        if workspace.exists(self._current):
            self._columns, self._partitions, active_copies = workspace.read(
                self._current
            ).first()
        self._copy_of = {copy_id // 2: copy_id for copy_id in active_copies}

    def partition(self) -> Column:
        """Return an expression for each row's partition ID."""
        return deterministic_salt(struct(*self._keys), self._partitions)

    def read(self, partition_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Requires at least one prior upsert."""
        selected_ids = (
            self._copy_of.keys()
            if partition_ids is None
            else self._copy_of.keys() & partition_ids
        )
        if not selected_ids:
            return create_local_df(self._workspace.spark, [], self._columns)
        folders = [
            f"{self._folder}/copy={self._copy_of[partition]}"
            for partition in selected_ids
        ]
        return self._workspace.spark.read.schema(self._columns).parquet(*folders)

    def upsert(
        self, updates_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> list[int]:
        """Merge ``updates_df`` into the table and return the IDs of the rewritten partitions.

        ``merge`` receives the union of the affected partitions and the updates, and must keep at
        least one row per key.
        """
        self._columns = self._columns or updates_df.schema.toNullable().toDDL()
        with Scratch(self._workspace.spark) as scratch:
            updates_df = scratch.save(updates_df)
            affected_ids = [
                row[0]
                for row in updates_df.select(self.partition()).distinct().collect()
            ]
            inactive_copies = {
                partition: self._copy_of.get(partition, 2 * partition + 1) ^ 1
                for partition in affected_ids
            }
            odd_copy_partitions = [
                partition
                for partition, copy_id in inactive_copies.items()
                if copy_id % 2
            ]
            copy_id = 2 * self.partition() + self.partition().isin(
                odd_copy_partitions
            ).cast("int")
            merged_df = merge(
                self.read(affected_ids).unionByName(updates_df)
            ).withColumn("copy", copy_id)
            writer = merged_df.hint("rebalance", "copy").write.partitionBy("copy")
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self._folder, "overwrite"
            )
        self._switch(self._copy_of | inactive_copies)
        return affected_ids

    def _switch(self, copy_by_partition: dict[int, int]) -> None:
        spark = self._workspace.spark
        active_copies = sorted(copy_by_partition.values())
        manifest_df = create_local_df(
            spark, [(self._columns, self._partitions, active_copies)], _MANIFEST_SCHEMA
        )
        self._workspace.overwrite(self._current, manifest_df)
        self._copy_of = copy_by_partition
        if active_copies:
            spark.sql(
                f"CREATE OR REPLACE VIEW {self._workspace.qualified(self._name)} AS "
                f"SELECT {', '.join(StructType.fromDDL(self._columns).names)} "
                f"FROM parquet.`{self._folder.replace('`', '``')}` "
                f"WHERE copy IN ({', '.join(map(str, active_copies))})"
            )
