"""Check that skew-safe operations match their standard equivalents and distribute hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from rxtract.relational import joins, words
from rxtract.relational.components import connected_components
from rxtract.relational.joins import (
    join_skewed,
    deterministic_salt,
    with_group_aggregates,
)
from rxtract.relational.ordering import exact_percentiles, with_lag, with_rank
from rxtract.relational.settings import (
    MAX_INLINE_SETTINGS,
    cross_join_settings,
    with_setting,
)
from rxtract.sources.local import create_local_df
from tests.support import assert_same_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which about 80% of the rows have key 0."""
    return spark.range(30_000).selectExpr(
        "id", "if(id % 5 > 0, 0, id % 97) AS key", "hash(id) % 200000 AS value"
    )


def get_largest_partition_fraction(df):
    partition_sizes = (
        df.withColumn("task", spark_partition_id()).toPandas()["task"].value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_group_aggregates(skewed):
    aggregated_df = with_group_aggregates(
        skewed, ["key"], deterministic_salt("id"), low=(F.min, "value")
    )
    expected_df = skewed.withColumn(
        "low", F.min("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(aggregated_df.select(expected_df.columns), expected_df)
    assert get_largest_partition_fraction(aggregated_df) < 0.4


@pytest.mark.parametrize(
    ("how", "hot"), [("inner", 0), ("left_semi", 0), ("left", None)]
)
def test_salted_join(spark, skewed, how, hot):
    df = skewed.replace({0: hot}, subset="key")
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS found")
    joined_df = join_skewed(df, lookup_df, "key", "id", how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert get_largest_partition_fraction(joined_df) < 0.6


def test_salted_join_distributes_many_hot_keys(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": 16})
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 10)
    df = spark.range(16_000).selectExpr("id", "id % 40 AS key")
    joined_df = join_skewed(df, spark.range(40).toDF("key"), "key", "id")
    joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert (
        len(joined_pdf) == 16_000
        and joined_pdf.groupby(["key", "task"]).size().max() < 400 / 3
    )


@pytest.mark.parametrize(
    "hot", ["0", "1", "long" * 75, None], ids=lambda word: str(word)[:4]
)
def test_joins_dictionary_too_large_to_broadcast(spark, skewed, monkeypatch, hot):
    tokens_df = skewed.selectExpr("id", "string(key) AS word").replace({"0": hot})
    dictionary_df = spark.range(0, 200, 2).selectExpr(
        "string(id) AS word", "array(id) AS senses"
    )
    predicate = col("listed") | (col("id") % 3 == 0)
    expected_df = words.join_dictionary(
        tokens_df, dictionary_df, "word", "id", predicate
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(words, "MAX_COMMON_WORDS", 10)
    joined_df = words.join_dictionary(tokens_df, dictionary_df, "word", "id", predicate)
    assert_same_rows(joined_df, expected_df)
    assert get_largest_partition_fraction(joined_df) < 0.4


def test_rank_and_lag_match_window_functions(skewed):
    window_spec = Window.partitionBy("key").orderBy("value", "id")
    assert_same_rows(
        with_rank(skewed, ["key"], ["value", "id"], "rank"),
        skewed.withColumn("rank", row_number().over(window_spec)),
    )
    lagged_df = with_lag(skewed, ["key"], ["value", "id"], ["id"], "previous")
    expected_df = skewed.withColumn("previous", lag(struct("id")).over(window_spec))
    assert sorted(lagged_df.collect()) == sorted(expected_df.collect())


def test_exact_percentiles(skewed):
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    histogram_df = skewed.groupBy("key", "value").count()
    groups = skewed.groupBy("key").agg(sort_array(collect_list("value"))).collect()
    expected = [
        {
            "key": key,
            **{
                name: values[(len(values) * p - 1) // 100]
                for name, p in percentiles.items()
            },
        }
        for key, values in groups
    ]
    assert_same_rows(
        exact_percentiles(histogram_df, ["key"], "value", "count", percentiles),
        expected,
    )


@pytest.mark.parametrize("settings", [0, 3, MAX_INLINE_SETTINGS + 1])
def test_cross_join_settings_handles_any_table_size(spark, monkeypatch, settings):
    monkeypatch.setattr("rxtract.relational.settings.BLOCK_BYTES", 4_000)
    joined_df = cross_join_settings(spark.range(7), spark.range(settings).toDF("n"))
    assert sorted(joined_df.collect()) == [
        (row_id, n) for row_id in range(7) for n in range(settings)
    ]
    assert "Join" not in get_executed_plan(joined_df)
    assert settings != 3 or "Exchange" not in get_executed_plan(joined_df)


@pytest.mark.parametrize("settings", [0, 3, MAX_INLINE_SETTINGS + 1])
def test_with_setting_handles_any_table_size(spark, settings):
    settings_df = spark.range(settings).selectExpr("id", "string(-id) AS kind")
    result_df = with_setting(spark.range(200), settings_df, "id", "kind")
    assert sorted(result_df.collect()) == [(i, str(-i)) for i in range(settings)]
    assert settings != 3 or "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("chunk_edges", [40, 1_000_000])
def test_connected_components_of_chain_star_and_pairs(spark, configure, chunk_edges):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 40})
    nodes = random.Random(1).sample(range(-(10**6), 10**6), 900)
    chain, star = nodes[:500], nodes[500:800]
    pairs = list(zip(nodes[800:850], nodes[850:]))
    edges = [*zip(chain, chain[1:]), *[(star[0], leaf) for leaf in star], *pairs]
    random.Random(2).shuffle(edges)

    labels_df = connected_components(
        create_local_df(spark, edges, "source long, target long"), chunk_edges
    )
    components = (
        labels_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(row[1] for row in components) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_giant_component_does_not_cause_partition_skew(spark, configure, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 20)
    edges_df = spark.range(0, 8_000, 1, 2).selectExpr(
        "id AS source", "id + 1 AS target"
    )
    labels_df = connected_components(edges_df)
    assert (
        labels_df.select("component").distinct().count() == 1
        and get_largest_partition_fraction(labels_df) < 0.4
    )
