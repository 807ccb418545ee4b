"""Rank, lag and percentile calculations that scale to groups of any size.

A window function sorts an entire group in one task. These functions split the sort order into
range blocks, process each block separately, and combine only one summary row per block and group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    max_by,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from rxtract.sources.storage import materialize


def integer_block(value: Column | str) -> Column:
    """Map a 32-bit integer to one of 65,536 ordered blocks of 65,536 values."""
    return shiftright(value, 16)


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must be unique within a group."""
    blocks_df = _assign_range_blocks(df, keys, order_by)
    sizes_df = blocks_df.groupBy(*keys, "block").count()
    offsets_df = sizes_df.select(
        *keys, "block", _exclusive_prefix_sum("count", keys).alias("offset")
    )
    rank_in_block = row_number().over(
        Window.partitionBy(*keys, "block").orderBy(*order_by)
    )
    ranked_df = blocks_df.join(offsets_df, [*keys, "block"]).withColumn(
        output_col, col("offset") + rank_in_block
    )
    return ranked_df.select(*df.columns, output_col)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of the previous row's ``value_cols``, or null for the first row of a group."""
    blocks_df = _assign_range_blocks(df, keys, order_by)
    block_ends_df = blocks_df.groupBy(*keys, "block").agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("last")
    )
    prev_block_end = lag("last").over(Window.partitionBy(*keys).orderBy("block"))
    lag_in_block = lag(struct(*value_cols)).over(
        Window.partitionBy(*keys, "block").orderBy(*order_by)
    )
    return (
        blocks_df.join(
            block_ends_df.select(*keys, "block", prev_block_end.alias("carried")),
            [*keys, "block"],
        )
        .withColumn(output_col, coalesce(lag_in_block, "carried"))
        .select(*df.columns, output_col)
    )


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute exact weighted percentiles per group.

    Each percentile is the smallest value whose cumulative weight reaches that percentage of the
    total. ``histogram_df`` must have one row per group and non-null 32-bit integer value.
    ``percents`` maps output column names to percentages.
    """
    blocks_df = histogram_df.withColumn("block", integer_block(value))
    sizes_df = blocks_df.groupBy(*keys, "block").agg(F.sum(weight).alias("size"))
    offsets_df = sizes_df.select(
        *keys,
        "block",
        _exclusive_prefix_sum("size", keys).alias("offset"),
        F.sum("size").over(Window.partitionBy(*keys)).alias("total"),
    )
    block_running_sum = F.sum(weight).over(
        Window.partitionBy(*keys, "block").orderBy(value)
    )
    cumulative_df = blocks_df.join(offsets_df, [*keys, "block"]).withColumn(
        "reached", col("offset") + block_running_sum
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("total") * percent, col(value)))

    return cumulative_df.groupBy(*keys).agg(
        *[percentile(p).alias(name) for name, p in percents.items()]
    )


def _assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries come from random sampling, so materialize to give both reads the same blocks.
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn("block", spark_partition_id()))


def _exclusive_prefix_sum(size_col: str, keys: Sequence[str]) -> Column:
    return F.sum(size_col).over(Window.partitionBy(*keys).orderBy("block")) - col(
        size_col
    )
