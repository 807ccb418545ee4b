"""Streaming deduplication for sources with at-least-once delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
)

from rxtract.sources.storage import StoragePath
from rxtract.sources.workspace import Workspace

MAX_HOT_IDS = 1024
MIN_HOT_COPIES = 2_000

_HOT_ID_SPLIT_MARKER = "_split_by_hot_ids"


def deduplicate_stream(
    df: DataFrame, id_col: str, is_hot: Column | None = None
) -> DataFrame:
    """Deduplicate a stream by id, however late the duplicates arrive. The state holds only ids.

    Unlike in a batch query, Spark shuffles all duplicates of an id to one task without partial
    aggregation. To limit skew, rows are deduplicated within each input partition first and then
    globally. This costs a second shuffle and a second state entry per row. Passing ``is_hot``, a
    predicate from :func:`build_hot_id_predicate`, limits that cost to the matching rows without
    changing the result.
    """

    def deduplicate_within_partitions(input_df: DataFrame) -> DataFrame:
        tagged_df = input_df.withColumn("reader", spark_partition_id())
        return tagged_df.dropDuplicates([id_col, "reader"]).drop("reader")

    if is_hot is None:
        return deduplicate_within_partitions(df).dropDuplicates([id_col])
    return (
        df.filter(~is_hot)
        .unionByName(deduplicate_within_partitions(df.filter(is_hot)))
        .dropDuplicates([id_col])
    )


def build_hot_id_predicate(
    workspace: Workspace, stream_name: str, id_col: str, backlog_df: DataFrame | None
) -> Column | None:
    """Build a predicate matching null ids and the most frequent ids in a stream's backlog.

    If the backlog is unknown, as for a long-running stream, every row is treated as hot. Spark can
    only resume from a checkpoint with the same plan shape, so this always returns None for a stream
    that was first started without ``backlog_df``.
    """
    checkpoint_path = workspace.checkpoint_folder(stream_name)
    marker = StoragePath(workspace.spark, f"{checkpoint_path}/{_HOT_ID_SPLIT_MARKER}")
    if (
        backlog_df is not None
        and not StoragePath(workspace.spark, checkpoint_path).exists()
    ):
        marker.touch()
    if not marker.exists():
        return None
    if backlog_df is None:
        return lit(True)
    return isnull(id_col) | col(id_col).isin(_find_hot_ids(backlog_df, id_col))


def _find_hot_ids(df: DataFrame, id_col: str) -> list:
    """Find the most frequent ids, using a fixed-size sketch to avoid shuffling them."""
    top_k = call_function("approx_top_k", col(id_col), lit(MAX_HOT_IDS))
    counts_df = df.filter(isnotnull(id_col)).agg(inline(top_k))
    return [
        row.item for row in counts_df.filter(col("count") >= MIN_HOT_COPIES).collect()
    ]
