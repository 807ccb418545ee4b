"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Convert each document to a globally ordered set (:mod:`rxtract.llm.shingle_sets`), and
   deduplicate identical sets into one *node*.
2. Partition the nodes into blocks of bounded size, grouping those that are likely to be similar.
3. Apply prefix filtering: join two blocks only if some of their nodes share a prefix token, and
   compare only those nodes. One side builds a trie and the other probes it
   (:mod:`rxtract.llm.prefix_tree`).
4. Emit link counts and a spanning forest for each block pair, rather than the matching pairs.

Memory is bounded under any skew. Counting the links in a cluster of distinct near-duplicates
requires joining every pair of its blocks. Finding the cluster alone is cheaper: adjacent blocks are
joined first, followed only by blocks that are not yet known to be connected.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from rxtract.llm.prefix_tree import PrefixTree, Sets
from rxtract.llm.shingle_sets import CHUNK_BYTES, build_shared_shingle_sets
from rxtract.llm.support.arrays import get_lengths, runs
from rxtract.llm.support.columns import document_key, doc_id_nulls_last
from rxtract.llm.support.parcels import early_shuffle_cleanup
from rxtract.relational.components import connected_components, label_local_components
from rxtract.relational.joins import (
    join_skewed,
    deterministic_salt,
    with_group_aggregates,
)
from rxtract.sources.storage import Scratch, materialize

NODES_PER_BLOCK = 1_024

# A set with more tokens counts as several nodes towards the block size.
_TOKENS_PER_NODE = 512
_PIECES = 256


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    *,
    count_links: bool = True,
    block_nodes: int = NODES_PER_BLOCK,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    The full ``text`` is split into words on ASCII whitespace, with A-Z lowercased. A text of fewer
    than ``words`` words has one shingle; a null or blank text has no shingles and no links.
    Shingles are compared by 64-bit hashes. Returns one row for each row of ``docs``:

    ``doc_id``, ``variant``  The id, and a hash that distinguishes texts with the same id.
    ``n_shingles``           The size of the shingle set.
    ``component_id``         The smallest ``doc_id`` in the row's connected component.
    ``is_first``             Whether the row sorts first in its component by id, then by variant.
    ``n_links``              With ``count_links``, the number of other rows linked to this one.

    Duplicate rows are linked to each other and get identical results. A null id sorts last, so it
    is the ``component_id`` only if the component has no other id. Extra columns are ignored, and
    empty input gives an empty result.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive, and percent from 1 to 100")
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        with early_shuffle_cleanup(spark):
            shingle_sets = scratch.save(
                build_shared_shingle_sets(docs, words, percent, chunk_bytes)
            )
        is_candidate = col("prefix") > 0
        members = scratch.save(_assign_nodes(shingle_sets.filter(is_candidate)))
        nodes = scratch.save(
            _assign_blocks(members.filter(col("row") == col("node")), block_nodes)
        )
        links = scratch.save(
            _find_links(
                nodes,
                percent,
                _pair_all_blocks if count_links else _pair_adjacent_blocks,
            )
        )
        if not count_links:
            regrouped = scratch.save(
                _assign_blocks_by_component(nodes, _find_components(links), block_nodes)
            )
            links = links.union(
                scratch.save(_find_links(regrouped, percent, _pair_unconnected_blocks))
            )

        singletons = shingle_sets.filter(~is_candidate).withColumns(
            {"component_id": col("doc_id"), "n_links": lit(0), "is_first": lit(True)}
        )
        columns = [
            "doc_id",
            "variant",
            "n_shingles",
            "component_id",
            "is_first",
            "n_links",
        ]
        linked = _with_components(members, links, scratch)
        result = linked.select(columns).unionByName(singletons.select(columns))
        return materialize(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the first row of each :func:`jaccard_join` component, with all its columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated.
    """
    key_cols = ["doc", "variant"]
    first_rows = jaccard_join(docs, words, percent, count_links=False).filter(
        "is_first"
    )
    keys_to_keep = first_rows.select(
        doc_id_nulls_last().alias("doc"), "variant"
    ).distinct()
    unique_docs = docs.select(*document_key(), struct("*").alias("row")).dropDuplicates(
        key_cols
    )
    return unique_docs.join(keys_to_keep, key_cols, "semi").select("row.*")


def _assign_nodes(df: DataFrame) -> DataFrame:
    """Choose one row per distinct set as its ``node``, and null out ``tokens`` on the others."""
    df = with_group_aggregates(
        df,
        ["fingerprint"],
        deterministic_salt("row", _PIECES),
        node=(F.min, "row"),
        copies=(F.sum, lit(1)),
    )
    tokens = when(col("row") == col("node"), col("tokens"))
    return df.withColumn("tokens", tokens).drop("fingerprint", "piece")


def _assign_blocks(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Hash-partition the nodes of each ``anchor`` into as many blocks as their size requires."""
    node_weight = ceil(size("tokens") / _TOKENS_PER_NODE)
    nodes = with_group_aggregates(
        nodes,
        ["anchor"],
        deterministic_salt("node", _PIECES),
        room=(F.sum, node_weight),
    )
    bucket = pmod(xxhash64("anchor", "node"), ceil(col("room") / block_nodes))
    block = xxhash64("anchor", bucket).alias("block")
    return nodes.select(
        "node", "anchor", block, "copies", "n_shingles", "tokens", "prefix"
    )


def _assign_blocks_by_component(
    nodes: DataFrame, components: DataFrame, block_nodes: int
) -> DataFrame:
    """Assign each large component to dedicated blocks, marked by a negative ``anchor``."""
    with_sizes = with_group_aggregates(
        components,
        ["component"],
        deterministic_salt("node", _PIECES),
        size=(F.sum, lit(1)),
    )
    large_components = with_sizes.filter(col("size") > block_nodes // 8).select(
        "node", "component"
    )
    anchor = coalesce(bitwise_not("component"), "anchor")
    return _assign_blocks(
        nodes.join(large_components, "node", "left").withColumn("anchor", anchor),
        block_nodes,
    )


def _find_links(
    nodes: DataFrame, percent: int, pair_blocks: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each linked ``node``, its local ``root`` and its ``links`` count, per block pair.

    ``pair_blocks`` takes one row per block and prefix token, and adds the ``other`` blocks to join.
    """
    token = explode(F.slice("tokens.token", 1, col("prefix"))).alias("token")
    postings = (
        nodes.select("node", "anchor", "block", token)
        .groupBy("token", "anchor", "block")
        .agg(collect_list("node").alias("nodes"))
    )
    candidates = (
        pair_blocks(postings)
        .filter((col("block") != col("other")) | (size("nodes") > 1))
        .groupBy("block", "other")
        .agg(array_distinct(flatten(collect_list("nodes"))).alias("nodes"))
        .select(
            least("block", "other").alias("host"),
            greatest("block", "other").alias("guest"),
            explode("nodes").alias("node"),
        )
    )
    return (
        candidates.join(nodes, "node")
        .groupBy("host", "guest")
        .applyInArrow(
            lambda group: _join_block_pair(group, percent),
            "node bigint, root bigint, links bigint",
        )
    )


def _pair_all_blocks(postings: DataFrame) -> DataFrame:
    return postings.join(postings.select("token", col("block").alias("other")), "token")


def _pair_adjacent_blocks(postings: DataFrame) -> DataFrame:
    window = Window.partitionBy("token").orderBy("block").rowsBetween(-1, 1)
    with_adjacent = postings.withColumn("around", collect_list("block").over(window))
    return with_adjacent.withColumn("other", explode("around"))


def _pair_unconnected_blocks(postings: DataFrame) -> DataFrame:
    """Pair blocks that share a token, without ever generating pairs within a large component."""
    other_postings = postings.selectExpr(
        "token", "anchor AS other_anchor", "block AS other"
    )
    anchors = other_postings.drop("other").distinct()
    is_unconnected = (col("anchor") >= 0) | (col("anchor") != col("other_anchor"))
    candidates = postings.join(anchors, "token").filter(is_unconnected)
    return candidates.join(other_postings, ["token", "other_anchor"])


def _join_block_pair(group: pa.Table, percent: int) -> pa.Table:
    group = group.sort_by("node")
    node, block, copies = (
        group[name].to_numpy() for name in ("node", "block", "copies")
    )
    build_block = group["host"][0].as_py()
    probe_block = group["guest"][0].as_py()
    build_rows = np.flatnonzero(block == build_block)
    probe_rows = np.flatnonzero(block == probe_block)
    sets = _build_ordered_sets(group)
    build_idx, probe_idx = np.nonzero(
        PrefixTree(sets.take(build_rows)).similar(sets.take(probe_rows), percent)
    )
    if build_block == probe_block:
        build_idx, probe_idx = (
            build_idx[build_idx < probe_idx],
            probe_idx[build_idx < probe_idx],
        )
    left = build_rows[build_idx]
    right = probe_rows[probe_idx]

    links = np.bincount(left, copies[right], len(group)) + np.bincount(
        right, copies[left], len(group)
    )
    root = node[label_local_components(len(group), left, right)]
    return pa.table(
        {"node": node, "root": root, "links": links.astype(np.int64)}
    ).filter(links > 0)


def _build_ordered_sets(group: pa.Table) -> Sets:
    """Build sets in reverse global order, so trie paths start with the most frequent tokens."""
    token_lists = group["tokens"].combine_chunks()
    token, frequency, weight = (
        values.to_numpy() for values in token_lists.flatten().flatten()
    )
    order = np.lexsort([token, frequency])[::-1]
    run_starts, run_lengths = runs(token[order])
    rank = np.empty(len(token), np.int64)
    rank[order] = np.repeat(np.arange(len(run_starts)), run_lengths)
    sizes = group["n_shingles"].to_numpy()
    weights = weight[order[run_starts]].astype(np.int64)
    reversed_sets = Sets(
        rank[::-1], get_lengths(token_lists)[::-1], sizes[::-1], weights
    )
    return reversed_sets.take(np.arange(len(group))[::-1])


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.filter(col("node") != col("root")).select("node", "root")
    return connected_components(edges.toDF("source", "target"))


def _with_components(
    members: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    sort_key = struct(doc_id_nulls_last().alias("doc"), "variant", "doc_id")
    nodes = (
        members.groupBy("node")
        .agg(F.min(sort_key).alias("place"))
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(_find_components(links), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    nodes = with_group_aggregates(
        scratch.save(nodes),
        ["component"],
        deterministic_salt("node", _PIECES),
        first=(F.min, "place"),
    )
    return join_skewed(
        members, nodes.select("node", "links", "first"), "node", "row"
    ).withColumns(
        {
            "component_id": col("first.doc_id"),
            "n_links": coalesce("links", lit(0)) + col("copies") - 1,
            "is_first": sort_key == col("first"),
        }
    )
