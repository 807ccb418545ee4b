"""Joins between large tables and settings tables, such as prompts or endpoints.

Up to ``MAX_INLINE_SETTINGS`` rows are inlined as literals, which avoids a shuffle and allows
predicate pushdown. Larger settings tables are broadcast based on their estimated size.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from rxtract.relational.joins import (
    fits_broadcast,
    join_skewed,
    estimate_size_bytes,
    deterministic_salt,
)
from rxtract.relational.rows import union_all

MAX_INLINE_SETTINGS = 100
BLOCK_BYTES = 32 << 20


def with_setting(
    df: DataFrame,
    settings_df: DataFrame,
    key: str,
    column: str,
    *,
    keep_unlisted: bool = False
) -> DataFrame:
    """Add ``column`` from the settings table, whose join ``key`` must be unique and non-null."""
    lookup_df = settings_df.select(key, column)
    inline_rows = _collect_if_small(lookup_df)
    if not inline_rows:
        return _join_settings(df, lookup_df, key, "left" if keep_unlisted else "inner")
    keys, values = map(list, zip(*inline_rows, strict=True))
    value = map_from_arrays(lit(keys), lit(values))[col(key)]
    filtered_df = df if keep_unlisted else df.filter(col(key).isin(keys))
    return filtered_df.withColumn(column, value.cast(lookup_df.schema[column].dataType))


def cross_join_settings(df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Cross join with the settings table, returning one row per input row and setting."""
    inline_rows = _collect_if_small(settings_df)
    if not inline_rows:
        num_blocks = estimate_size_bytes(settings_df) // BLOCK_BYTES + 1
        setting = struct(*settings_df.columns)
        block_dfs = (
            settings_df.filter(deterministic_salt(setting, num_blocks) == i)
            for i in range(num_blocks)
        )
        block_arrays = (
            block_df.agg(collect_list(setting)).scalar() for block_df in block_dfs
        )
        return union_all(
            df.select("*", inline(block_array)) for block_array in block_arrays
        )

    def to_struct_literal(row: Row) -> Column:
        return struct(*map(lit, row)).cast(settings_df.schema)

    return df.select("*", inline(array(*map(to_struct_literal, inline_rows))))


def _join_settings(
    df: DataFrame, settings_df: DataFrame, key: str, how: str
) -> DataFrame:
    if fits_broadcast(settings_df):
        return df.join(broadcast(settings_df), key, how)
    if df.isStreaming:
        return df.join(settings_df, key, how)
    return join_skewed(df, settings_df, key, struct(*df.columns), how)


def _collect_if_small(settings_df: DataFrame) -> list[Row] | None:
    rows = settings_df.take(MAX_INLINE_SETTINGS + 1)
    return rows if len(rows) <= MAX_INLINE_SETTINGS else None
