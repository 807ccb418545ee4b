"""Cluster spelling variants of entity names by edit distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    xxhash64,
)

from rxtract.operators.scoring import explode_entity_matches
from rxtract.relational.components import connected_components
from rxtract.relational.joins import deterministic_salt, with_group_aggregates
from rxtract.sources.storage import materialize

# Shorter names are too often one edit away from an unrelated name. This threshold also excludes
# null items, which appear as "none" in scored rows.
MIN_NAME_CHARS = 6


def group_spelling_variants(scored: DataFrame) -> DataFrame:
    """Return each entity in the scored rows with its group size and canonical spelling.

    Groups are the connected components of the single-edit graph. The canonical spelling is the one
    annotated most often, with ties broken by highest prediction count, then by code point order.
    """
    entities = materialize(
        explode_entity_matches(scored)
        .filter(length("entity") >= MIN_NAME_CHARS)
        .groupBy("entity")
        .agg(
            count_if("in_truth").alias("truth_count"),
            count_if("in_prediction").alias("predicted_count"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = entities.join(
        connected_components(build_single_edit_edges(entities)), "node", "left"
    )
    sort_key = struct(-col("truth_count"), -col("predicted_count"), "entity")
    return with_group_aggregates(
        members.withColumn("component", coalesce("component", "node")),
        ["component"],
        deterministic_salt("node"),
        group_size=(F.sum, lit(1)),
        preferred=(F.min, sort_key),
    ).select(
        "entity",
        "truth_count",
        "predicted_count",
        "group_size",
        col("preferred.entity").alias("canonical_entity"),
    )


def build_single_edit_edges(entities: DataFrame) -> DataFrame:
    """Build edges over ``entities(node, entity)`` with the connectivity of all single-edit pairs.

    Each name is expanded into patterns with a wildcard substituted or inserted at each position.
    Two names are one edit apart if and only if they share a pattern, so it is enough to link each
    name to the lowest node ID per pattern. A pattern matches at most one name per alphabet character.
    """
    position, width = col("cut"), col("width")
    wildcards = (
        entities.select("node", "entity")
        .withColumn("width", explode(lit([0, 1])))
        .withColumn("cut", explode(sequence(lit(0), length("entity") - width)))
    )
    remaining_chars = concat(
        left("entity", position), substr("entity", position + width + 1)
    )
    # Hash each pattern to 128 bits so shuffle size does not grow quadratically with name length.
    pattern_hashes = wildcards.withColumn("rest", remaining_chars).select(
        "node",
        xxhash64(position, "rest").alias("high"),
        xxhash64("rest", position).alias("low"),
    )
    min_node = F.min("node").over(Window.partitionBy("high", "low"))
    edges = pattern_hashes.select(col("node").alias("source"), min_node.alias("target"))
    return edges.filter(col("source") != col("target")).distinct()
