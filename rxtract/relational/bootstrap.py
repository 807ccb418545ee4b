"""Bootstrap confidence intervals for means, without an O(rows * resamples) cost."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, pmod

from rxtract.sources.local import create_local_df
from rxtract.sources.storage import materialize

_NUM_BLOCKS = 64
_SUMMARY_SCHEMA = "metric string, row_count bigint, mean double"


def bootstrap_means(
    df: DataFrame,
    metrics: Sequence[str],
    num_resamples: int,
    confidence: float,
    seed: int,
) -> DataFrame:
    """Return ``row_count``, ``mean`` and the percentile interval (``low``, ``high``) per metric.

    Sampling n rows with replacement is one multinomial draw over the distinct rows, so only their
    counts are needed. Distinct rows are hashed into a fixed number of blocks: an initial draw sets
    each block's sample size for every resample, and the blocks are then sampled in parallel.
    All metrics use the same draws, and the intervals are deterministic for a given seed.
    """
    block_expr = pmod(F.hash(*metrics), lit(_NUM_BLOCKS))
    value_counts_df = materialize(
        df.groupBy(*metrics).count().withColumn("block", block_expr)
    )
    sum_exprs = [F.sum(col(name) * col("count")).alias(name) for name in metrics]
    blocks = sorted(
        value_counts_df.groupBy("block")
        .agg(F.sum("count").alias("size"), *sum_exprs)
        .collect()
    )
    row_count = sum(block.size for block in blocks)
    if not row_count:
        empty_summary = [(name, 0, None, None, None) for name in metrics]
        return create_local_df(
            df.sparkSession,
            empty_summary,
            f"{_SUMMARY_SCHEMA}, low double, high double",
        )

    probabilities = [block.size / row_count for block in blocks]
    sample_sizes = np.random.default_rng(seed).multinomial(
        row_count, probabilities, num_resamples
    )
    sample_sizes_by_block = {
        block.block: sample_sizes[:, index] for index, block in enumerate(blocks)
    }

    def resample_block(table: pa.Table) -> pa.Table:
        block_id = table["block"][0].as_py()
        rng = np.random.default_rng([seed, block_id + 1])
        return _compute_resampled_sums(
            table, metrics, sample_sizes_by_block[block_id], rng
        )

    schema = ", ".join(["resample bigint", *[f"`{name}` double" for name in metrics]])
    means_df = (
        value_counts_df.groupBy("block")
        .applyInArrow(resample_block, schema)
        .unpivot("resample", list(metrics), "metric", "sum")
        .groupBy("metric", "resample")
        .agg((F.sum("sum") / row_count).alias("resampled"))
    )
    tail_probability = (1 - confidence) / 2
    intervals_df = means_df.groupBy("metric").agg(
        percentile("resampled", tail_probability).alias("low"),
        percentile("resampled", 1 - tail_probability).alias("high"),
    )
    observed_summary = [
        (name, row_count, sum(block[name] for block in blocks) / row_count)
        for name in metrics
    ]
    return create_local_df(df.sparkSession, observed_summary, _SUMMARY_SCHEMA).join(
        intervals_df, "metric"
    )


def _compute_resampled_sums(
    value_counts: pa.Table,
    metrics: Sequence[str],
    sample_sizes: np.ndarray,
    rng: np.random.Generator,
) -> pa.Table:
    value_counts = value_counts.sort_by([(name, "ascending") for name in metrics])
    values = np.column_stack([value_counts[name].to_numpy() for name in metrics])
    counts = value_counts["count"].to_numpy()
    probabilities = counts / counts.sum()
    sums = np.array(
        [rng.multinomial(size, probabilities) @ values for size in sample_sizes]
    )
    return pa.table(
        {
            "resample": np.arange(len(sample_sizes)),
            **dict(zip(metrics, sums.T, strict=True)),
        }
    )
