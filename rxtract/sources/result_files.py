"""Read evaluation results from pipe-delimited text files."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count

from rxtract.functions.cleaning import tolerant_list
from rxtract.names import STORED_PREDICTION_COL, GROUND_TRUTH_COL
from rxtract.session import configured

_SCHEMA = f"sentence string, {GROUND_TRUTH_COL} string, {STORED_PREDICTION_COL} string"

# Pipe-delimited with a header row. Quoted fields may span multiple lines.
_CSV_OPTIONS = {
    "header": True,
    "sep": "|",
    "multiLine": True,
    "quote": '"',
    "escape": "\\",
}

# Spark assumes a 4 MB open cost per file when packing files into partitions. CSV parsing is slow
# enough that opening a file only costs as much as parsing a few tens of kilobytes.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST = "64k"


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the file open cost in a ``with`` block so tasks are sized by bytes, not file count.

    Packing still respects ``spark.sql.files.maxPartitionBytes``. An open cost set explicitly on
    the session takes precedence.
    """
    return configured(
        spark, {_OPEN_COST_SETTING: spark.conf.get(_OPEN_COST_SETTING, _OPEN_COST)}
    )


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read result files recursively, adding each record's ``path`` and parsing lists as arrays.

    Multiline records make the files non-splittable, so each is read by a single task. For many
    small files, read and save the rows inside :func:`pack_small_files`.
    """
    # Parser buffers are allocated per file and must also fit the extra fields that get dropped.
    buffer_options = {
        "maxColumns": _get_field_count_bound(spark, folder),
        "inputBufferSize": 1 << 16,
    }
    reader = spark.read.schema(_SCHEMA).options(**_CSV_OPTIONS, **buffer_options)
    return reader.csv(folder, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        "sentence",
        *[
            tolerant_list(name).alias(name)
            for name in (GROUND_TRUTH_COL, STORED_PREDICTION_COL)
        ],
    )


def _get_field_count_bound(spark: SparkSession, folder: str) -> int:
    """Return an upper bound on the number of fields per record.

    The bound holds even if an unbalanced quote turns an entire file into one record.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    separator_count = F.sum(regexp_count("value", lit("[|]"))).alias("separators")
    per_file_df = lines_df.groupBy("_metadata.file_path").agg(separator_count)
    return (per_file_df.agg(F.max("separators")).first()[0] or 0) + len(
        _SCHEMA.split(",")
    )
