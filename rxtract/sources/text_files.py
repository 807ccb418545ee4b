"""Write each text to its own file, byte for byte, on any file system.

Only Spark's built-in writers support every file system and handle task retries safely. The text
writer appends a line separator to each record and generates its own file names, so each text's
last byte is used as the separator and files are identified by write order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    length,
    regexp_replace,
    row_number,
    substring,
)

from rxtract.relational.joins import deterministic_salt
from rxtract.session import map_concurrently
from rxtract.sources.storage import Scratch, materialize

_FILE_KEY_PATTERN = r"/(\d+)/shelf=(\d+)/[^/]*c0*(\d+)\.txt$"


def write_text_files(
    df: DataFrame, id_col: str, text_col: str, folder: str
) -> DataFrame:
    """Write one file per non-null, non-empty text, and return its unique ID and ``file`` key.

    ``file`` matches the result of :func:`file_key` for the output path. The number of subfolders is
    bounded by the cluster's parallelism rather than the number of texts.
    """
    spark = df.sparkSession
    content = col(text_col).cast("binary")
    num_buckets = spark.sparkContext.defaultParallelism
    non_empty_df = df.filter(length(content) > 0).select(
        id_col,
        conv(F.hex(substring(content, -1, 1)), 16, 10).cast("int").alias("ending"),
        deterministic_salt(id_col, num_buckets).alias("shelf"),
        substring(content, 1, length(content) - 1).alias("body"),
    )
    with Scratch(spark) as scratch:
        non_empty_df = scratch.save(non_empty_df, "ending")

        def write_group(last_byte: int) -> None:
            group_df = non_empty_df.filter(col("ending") == last_byte).repartitionById(
                num_buckets, "shelf"
            )
            sorted_df = group_df.sortWithinPartitions("shelf", id_col)
            writer = sorted_df.select("shelf", col("body").cast("string")).write
            options = {
                "maxRecordsPerFile": 1,
                "encoding": "ISO-8859-1",
                "lineSep": chr(last_byte),
            }
            writer.partitionBy("shelf").options(**options).text(
                f"{folder}/{last_byte}", "none"
            )

        last_bytes = [
            row.ending for row in non_empty_df.select("ending").distinct().collect()
        ]
        map_concurrently(spark, write_group, last_bytes or [ord("\n")])
        file_index = (
            row_number().over(Window.partitionBy("ending", "shelf").orderBy(id_col)) - 1
        )
        file_key_col = concat_ws("/", "ending", "shelf", file_index).alias("file")
        return materialize(non_empty_df.select(id_col, file_key_col))


def file_key(path: Column | str) -> Column:
    """Extract the unique key from the path of a file written by :func:`write_text_files`."""
    return regexp_replace(path, f"^.*{_FILE_KEY_PATTERN}", "$1/$2/$3")
