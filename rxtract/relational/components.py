"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns random ranks to the nodes and merges every node into the lowest-ranked node
it is known to be connected to. The remaining edges form the next, smaller graph. The expected
number of iterations is logarithmic in the size of a component, regardless of its diameter.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from rxtract.relational.joins import join_skewed
from rxtract.sources.storage import Scratch, materialize

DEFAULT_CHUNK_EDGES = 2_000_000


def connected_components(
    edges: DataFrame, chunk_edges: int = DEFAULT_CHUNK_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges(source bigint, target bigint)``.

    Each task holds about ``chunk_edges`` edges in memory at a time, regardless of node degree.
    Joins are salted to handle skew from high-degree nodes and giant components.
    """
    merge_dfs: list[DataFrame] = []
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.save(edges)
        while not merge_dfs or not edges.isEmpty():
            merge_dfs.append(
                materialize(_find_merge_targets(edges, len(merge_dfs), chunk_edges))
            )
            edges = scratch.save(_contract_edges(edges, merge_dfs[-1]))

    labels_df = merge_dfs.pop()
    for merge_df in reversed(merge_dfs):
        final_labels_df = labels_df.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels_df = join_skewed(
            merge_df, final_labels_df, "component", "node", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels_df


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node (0, 1, ...) of an in-memory graph with its component's lowest node ID."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        low = np.minimum(root[left], root[right])
        high = np.maximum(root[left], root[right])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_merge_targets(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    ranked_df = edges.select(
        "source",
        "target",
        xxhash64(lit(seed), "source").alias("source_rank"),
        xxhash64(lit(seed), "target").alias("target_rank"),
    )
    candidates_df = ranked_df.mapInArrow(
        lambda batches: map(_propose_merges, _iter_chunks(batches, chunk_edges)),
        "node bigint, component bigint, rank bigint",
    )
    return candidates_df.groupBy("node").agg(
        min_by("component", "rank").alias("component")
    )


def _contract_edges(edges: DataFrame, merge_df: DataFrame) -> DataFrame:
    contracted_df = edges.withColumn("edge", xxhash64("source", "target"))
    for node_col in ("source", "target"):
        lookup_df = merge_df.withColumnRenamed("node", node_col)
        contracted_df = join_skewed(
            contracted_df, lookup_df, node_col, "edge", counted=edges
        )
        contracted_df = contracted_df.drop(node_col).withColumnRenamed(
            "component", node_col
        )
    return (
        contracted_df.filter(col("source") != col("target"))
        .select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _propose_merges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its component within this chunk of edges."""
    source, target, source_rank, target_rank = (
        column.to_numpy() for column in edges.columns
    )
    nodes, first_indices, inverse_indices = np.unique(
        np.r_[source, target], return_index=True, return_inverse=True
    )
    ranks = np.r_[source_rank, target_rank][first_indices]
    rank_order = np.argsort(ranks, kind="stable")
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    root = label_local_components(
        len(nodes), *np.split(np.argsort(rank_order)[inverse_indices], 2)
    )
    return pa.record_batch(
        {"node": nodes, "component": nodes[root], "rank": ranks[root]}
    )
