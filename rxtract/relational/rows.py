"""Helpers to union, split, deduplicate, explode and sample DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode_outer, struct, xxhash64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_at_timestamp(
    df: DataFrame, timestamp_col: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows before an ISO 8601 cutoff and the rows at or after it.

    ``timestamp_col`` must not contain nulls.
    """
    is_before = col(timestamp_col) < lit(cutoff).cast("timestamp")
    return df.filter(is_before), df.filter(~is_before)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Uses an aggregation instead of a window, so each task shuffles at most one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*df.columns)


def explode_items(
    df: DataFrame,
    array_col: Column | str,
    item_col: str,
    position_col: str = "position",
) -> DataFrame:
    """Explode an array into one row per non-null item, with its 0-based position.

    Uses an outer explode because a plain explode makes Spark infer a filter for empty arrays,
    which evaluates the array expression a second time.
    """
    exploded_df = df.select(
        "*", posexplode_outer(array_col).alias(position_col, item_col)
    )
    return exploded_df.filter(col(item_col).isNotNull())


def uniform_sample(
    df: DataFrame, row_id: str, sample_size: int, total_rows: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` of ``total_rows`` rows without replacement by hashing unique IDs.

    The sample is independent of row order and partitioning.
    """
    row_hash = xxhash64(lit(seed), row_id)
    # Hashes are uniform, so this fraction contains the full sample with probability > 1 - 1e-40.
    # Without the pre-filter, every task would send ``sample_size`` rows to the final task.
    fraction = (2 * sample_size + 200) / max(total_rows, 1)
    if fraction < 1:
        df = df.filter(row_hash < int((2 * fraction - 1) * 2**63))
    return df.orderBy(row_hash, row_id).limit(sample_size)
