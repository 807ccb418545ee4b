"""Read the input tables of a corpus with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxtract.sources.storage import StoragePath

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_SMALL_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class Corpus:
    """A folder that stores each table as ``<name>.parquet``, either a file or a folder of files."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from :data:`SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    @property
    def documents(self) -> DataFrame:
        """The training documents.

        A single small file would run as one task, so it is repartitioned across all cores.
        """
        docs = self.table("documents")
        path = StoragePath(self.spark, self._path("documents"))
        if path.is_folder() or path.size() > _SMALL_FILE_BYTES:
            return docs
        return docs.repartition(self.spark.sparkContext.defaultParallelism, "doc_id")

    def labels(self, label_col: str) -> DataFrame:
        """Return ``doc_id`` and ``label``, taken from the ``quality`` or ``toxic`` column."""
        return self.table("labels").select("doc_id", col(label_col).alias("label"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
