"""A catalog namespace for job output tables."""

import re
import uuid
import zlib
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rxtract.relational.rows import union_all
from rxtract.session import map_concurrently
from rxtract.sources.storage import (
    ManagedFolder,
    DoubleBufferedFolder,
    StoragePath,
    get_shared_folder,
)

_NAME = re.compile(r"[A-Za-z0-9]\w*", re.ASCII)


class Workspace:
    """A namespace of Parquet tables with atomic overwrites.

    A plain overwrite deletes a table before writing the new rows, so a failure loses both. Here the
    rows are written to a staging folder first and the catalog location is updated afterwards. An
    existing table is therefore complete, and a job may read the table that it overwrites. Two
    versions are retained, and each table supports one writer at a time.

    The namespace is created if it is missing, at ``location`` or else in the shared folder; a
    unique name is generated if none is given. Reopening it re-registers any tables missing from the
    catalog, since Spark's default catalog does not persist between applications.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str | None = None,
        location: str | None = None,
    ):
        self.spark = spark
        self.namespace = namespace or f"rxtract_{uuid.uuid4().hex}"
        self._prefix = ".".join(map(_quote_identifier, self.namespace.split(".")))
        self._schema_by_folder: dict[str, StructType] = {}
        root_path = StoragePath(
            spark, location or f"{get_shared_folder(spark)}/{self.namespace}"
        ).absolute()
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._prefix} LOCATION {_quote_literal(root_path)}"
        )
        self.location = unquote(spark.catalog.getDatabase(self._prefix).locationUri)
        self._attach_stored_tables()

    def use(self) -> None:
        """Set this as the session's current namespace, so SQL can use unqualified table names."""
        self.spark.sql(f"USE {self._prefix}")

    def qualified(self, table: str) -> str:
        """Return the quoted, qualified table name for use in SQL."""
        return f"{self._prefix}.{_quote_identifier(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read the current version of the table."""
        return self.spark.table(self.qualified(table))

    def read_all(self, tables: Iterable[str]) -> DataFrame:
        """Union several tables, adding a leading ``table_name`` column."""
        return union_all(
            self.read(t).select(lit(t).alias("table_name"), "*") for t in tables
        )

    def folder_of(self, table: str) -> str | None:
        """Return the table's data folder, or None if it has not been written."""
        return self._home(table).current()

    def version_of(self, table: str) -> int:
        """Return the number of times the table has been written in full."""
        return self._home(table).version()

    def overwrite(self, table: str, df: DataFrame, **options: object) -> None:
        """Overwrite the table with ``df``. ``options`` are passed to the Parquet writer."""
        old_folder = self.folder_of(table)
        new_folder = self._write(table, df, options)
        if (
            old_folder
            and self.exists(table)
            and _same_types(self._schema(old_folder), df.schema)
        ):
            self._point(table, new_folder)
        else:
            self._drop_and_create(table, new_folder)

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite independent tables concurrently."""
        map_concurrently(
            self.spark, lambda table: self.overwrite(table, tables[table]), tables
        )

    def rebuild(self, table: str, df: DataFrame) -> None:
        """Drop and recreate the table with the schema and data of ``df``."""
        self._drop_and_create(table, self._write(table, df, {}))

    def create_if_missing(self, table: str, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists(table):
            self._create(table, self._write(table, df, {}))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. Create the table if it does not exist."""
        folder = self.folder_of(table)
        if folder:
            # Write to the path, as inserting by table name would first list all the table's files.
            _cast_to_schema(df, self._schema(folder)).write.parquet(
                folder, mode="append"
            )
            self._point(table, folder)
        elif self.exists(table):
            _cast_to_schema(df, self.read(table).schema).write.insertInto(
                self.qualified(table)
            )
        else:
            self._create(table, self._write(table, df, {}))

    def bucketed_copy(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Return a copy bucketed and sorted by ``key``, so joins need not shuffle or sort it.

        The copy is deleted when the application exits.
        """
        table = self.qualified(f"{name}_{uuid.uuid4().hex}")
        folder = ManagedFolder(self.spark, self.fixed_folder("files", name))
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table, "parquet", path=folder.location)
        folder.remove_at_exit()
        bucketed_df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return bucketed_df

    def create_view(self, name: str, query: str) -> None:
        """Create a view from a SQL query if it does not exist."""
        if not self.exists(name):
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS {query}"
            )

    def fixed_folder(self, subfolder: str, name: str) -> str:
        """Return a path that is stable across runs, such as for an export."""
        return f"{self.location}/{subfolder}/{_validate_identifier(name)}"

    def new_folder(self, name: str) -> str:
        """Return an unused path for non-table files, such as staged input or a saved model."""
        return ManagedFolder(self.spark, f"{self.location}/files/{name}").location

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location that stores a stream's progress and state."""
        return f"{self.location}/streams/{stream_name}"

    def _home(self, table: str) -> DoubleBufferedFolder:
        return DoubleBufferedFolder(self.spark, self.fixed_folder("tables", table))

    def _write(self, table: str, df: DataFrame, options: Mapping[str, object]) -> str:
        folder = self._home(table).replace(df.write.options(**options))
        self._schema_by_folder[folder] = df.schema.toNullable()
        return folder

    def _schema(self, folder: str) -> StructType:
        if folder not in self._schema_by_folder:
            self._schema_by_folder[folder] = self.spark.read.parquet(folder).schema
        return self._schema_by_folder[folder]

    def _point(self, table: str, folder: str) -> None:
        """Set the table's location in the catalog and invalidate its cached file listing."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET LOCATION {_quote_literal(folder)}"
        )

    def _create(self, table: str, folder: str) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({self._schema(folder).toDDL()}) "
            f"USING parquet LOCATION {_quote_literal(folder)}"
        )

    def _drop_and_create(self, table: str, folder: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        self._create(table, folder)

    def _attach_stored_tables(self) -> None:
        for table in StoragePath(self.spark, f"{self.location}/tables").children():
            catalog_folder = self._listed_folder(table)
            folder = self.folder_of(table)
            if folder and not catalog_folder:
                self._create(table, folder)
            elif folder and folder != catalog_folder:
                self._point(table, folder)

    def _listed_folder(self, table: str) -> str | None:
        if not self.exists(table):
            return None
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(table)}").collect()
        return {name: value for name, value, _ in details}["Location"]


def table_name(*parts: str) -> str:
    """Build a valid table name from arbitrary strings, with a checksum to avoid collisions."""
    sanitized = re.sub(r"\W", "_", "_".join(parts).lower(), flags=re.ASCII)
    return f"{sanitized}_{zlib.crc32(repr(parts).encode()):08x}"


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    if _same_types(df.schema, schema):
        return df
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])


def _same_types(left: StructType, right: StructType) -> bool:
    return left.simpleString() == right.simpleString()


def _validate_identifier(name: str) -> str:
    if not _NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return name


def _quote_identifier(name: str) -> str:
    return f"`{_validate_identifier(name)}`"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
