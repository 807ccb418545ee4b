"""Profile, extend and audit the stored baseline results that new models are compared against."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rxtract.functions.cleaning import strict_list
from rxtract.functions.metrics import to_entity_set
from rxtract.names import STORED_PREDICTION_COL, GROUND_TRUTH_COL
from rxtract.operators.predictions import get_latest_replies
from rxtract.relational.joins import deterministic_salt


def build_load_report(results: DataFrame) -> DataFrame:
    """Count rows, nulls, empty values, items and code points per text column in a single scan."""
    sentence = col("sentence")
    profiles = [_profile_column("sentence", sentence == "", count(sentence), sentence)]
    for col_name in (GROUND_TRUTH_COL, STORED_PREDICTION_COL):
        size = array_size(col_name)
        profiles.append(
            _profile_column(col_name, size == 0, F.sum(size), array_join(col_name, ""))
        )
    return results.agg(array(*profiles).alias("reports")).select(inline("reports"))


def build_missing_results(
    results: DataFrame, examples: DataFrame, replies: DataFrame, endpoint: str
) -> DataFrame:
    """Build rows for examples that the endpoint answered but that are missing from ``results``."""
    latest_replies = get_latest_replies(
        replies.filter(col("endpoint_name") == endpoint)
    )
    new_replies = latest_replies.join(
        results.select("example_id").distinct(), "example_id", "left_anti"
    )
    return examples.join(new_replies, "example_id").select(
        "example_id",
        "sentence",
        GROUND_TRUTH_COL,
        strict_list("reply").alias(STORED_PREDICTION_COL),
    )


def audit_results(results: DataFrame, examples: DataFrame) -> DataFrame:
    """Assign a ``finding`` to each result and report examples without a result as ``not_stored``.

    Results are salted to distribute hot or null ``example_id`` keys, and each example is replicated
    only for the salt values present. This also mitigates skew in the full outer join, where
    adaptive query execution cannot split skewed partitions.
    """
    salted_results = results.select(
        "result_id", "example_id", "sentence", GROUND_TRUTH_COL
    ).withColumn("piece", deterministic_salt("result_id"))
    salt_buckets = (
        salted_results.filter(col("example_id").isNotNull())
        .groupBy("example_id", "piece")
        .agg(F.min("result_id").alias("first_id"))
        .withColumn(
            "first_id", F.min("first_id").over(Window.partitionBy("example_id"))
        )
    )
    salted_examples = examples.select(
        "example_id",
        col("sentence").alias("sentence_now"),
        col(GROUND_TRUTH_COL).alias("truth_now"),
    ).join(salt_buckets, "example_id", "left")

    truth_matches = sort_array(to_entity_set(GROUND_TRUTH_COL)) == sort_array(
        to_entity_set("truth_now")
    )
    finding = (
        when(col("result_id").isNull(), "not_stored")
        .when(col("first_id").isNull(), "no_example")
        .when(col("first_id") < col("result_id"), "repeated")
        .when(~col("sentence").eqNullSafe(col("sentence_now")), "sentence_changed")
        .when(~truth_matches, "truth_changed")
        .otherwise("current")
    )
    joined = salted_results.join(salted_examples, ["example_id", "piece"], "full")
    return joined.select("result_id", "example_id", finding.alias("finding"))


def _profile_column(
    col_name: str, is_empty: Column, item_count: Column, text: Column
) -> Column:
    return struct(
        lit(col_name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(col(col_name).isNull()).alias("null_count"),
        count_if(is_empty).alias("empty_count"),
        zeroifnull(item_count).alias("item_count"),
        zeroifnull(F.sum(length(text))).alias("char_count"),
    )
