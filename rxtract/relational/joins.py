"""Joins and aggregations that handle data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rxtract.sources.local import create_local_df

MAX_SALT_BUCKETS = 1024
ROWS_PER_PIECE = 2_000
MAX_BROADCAST_BYTES = 128 << 20

_BYTES_PER_ENTRY = 64

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def deterministic_salt(
    row_id: Column | str, num_buckets: Column | int = MAX_SALT_BUCKETS
) -> Column:
    """Return a hash-based salt in ``[0, num_buckets)`` that is stable across task retries."""
    return pmod(xxhash64(row_id), lit(num_buckets)).cast("int")


def explode_salts(num_buckets: Column | int = MAX_SALT_BUCKETS) -> Column:
    """Replicate each row once for every possible value of :func:`deterministic_salt`."""
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt: Column, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group to one task.

    ``salt`` splits each group into a bounded number of buckets and is added as the ``piece``
    column. Each aggregate is ``(function, column)``, where the function must be able to merge its
    own partial results, like ``min``, ``max`` and ``sum``. Partial aggregates are computed per
    bucket, merged per group, and joined back on the keys and salt. Keys must not be null.
    """
    # With a nullable salt, Spark would filter only one side of the join and compute ``df`` twice.
    salted_df = df.withColumn("piece", coalesce(salt, lit(0)))
    partial_df = salted_df.groupBy(*keys, "piece").agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        ]
    )
    group_window = Window.partitionBy(*keys)
    merged_df = partial_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(merged_df, [*keys, "piece"])


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id: Column | str,
    how: str = "inner",
    *,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner, left or semi join to a lookup table with unique keys, salting the hot keys.

    Key frequencies are computed first; pass ``counted`` to use a cheaper source than ``df``. Any
    key, including null, with more than ``1 / MAX_SALT_BUCKETS`` of a large table's rows is salted.
    Only the lookup rows for those keys are replicated.
    """
    salt_counts = _get_hot_key_salt_counts(df if counted is None else counted, key)
    if not salt_counts:
        return df.join(lookup_df, key, how)
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, pieces int"
    hot_keys_df = broadcast(create_local_df(df.sparkSession, salt_counts, schema))
    num_buckets = coalesce(
        "pieces", when(isnull(key), dict(salt_counts).get(None, 1)).otherwise(1)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "piece", explode_salts(num_buckets)
    )
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "piece", deterministic_salt(row_id, num_buckets)
    )
    return (
        salted_df.drop("pieces")
        .join(replicated_df.drop("pieces"), [key, "piece"], how)
        .drop("piece")
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join the lookup table if it is small enough, otherwise use :func:`join_skewed`."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return join_skewed(df, lookup_df, key, row_id, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Scan the DataFrame to estimate its in-memory size in bytes."""
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_ENTRY
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _get_hot_key_salt_counts(df: DataFrame, key: str) -> list[tuple[object, int]]:
    """Return up to ``MAX_SALT_BUCKETS`` hot keys, each with its number of salt buckets."""
    counts_df = df.groupBy(key).count().filter(col("count") >= 2 * ROWS_PER_PIECE)
    top_counts = counts_df.orderBy(desc("count")).take(MAX_SALT_BUCKETS)
    if not top_counts:
        return []
    bucket_size = max(ROWS_PER_PIECE, df.count() // (2 * MAX_SALT_BUCKETS) + 1)
    return [
        (value, count // bucket_size)
        for value, count in top_counts
        if count >= 2 * bucket_size
    ]
