"""Profile raw reply formats and measure how the choice of cleaner affects scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    size,
)

from rxtract.functions.cleaning import CLEANERS, reply_form
from rxtract.names import GROUND_TRUTH_COL
from rxtract.operators.predictions import (
    deduplicate_calls,
    get_latest_replies,
    is_successful,
)
from rxtract.operators.scoring import macro_score_aggs, with_scores


def cleaned_replies(replies: DataFrame, cleaner_name: str) -> DataFrame:
    """Return ``reply_id`` and ``predicted`` per call, using the named cleaner from ``CLEANERS``."""
    predicted = CLEANERS[cleaner_name]("reply").alias("predicted")
    return deduplicate_calls(replies, "reply").select("reply_id", predicted)


def profile_reply_formats(replies: DataFrame) -> DataFrame:
    """Compute the count and share of each endpoint's successful replies by ``reply_form``."""
    reply_format = reply_form("reply").alias("reply_form")
    counts = (
        deduplicate_calls(
            replies.filter(is_successful()), "endpoint_name", reply_format
        )
        .groupBy("endpoint_name", "reply_form")
        .agg(count("*").alias("reply_count"))
    )
    endpoint_total = F.sum("reply_count").over(Window.partitionBy("endpoint_name"))
    return counts.withColumn("reply_share", col("reply_count") / endpoint_total)


def compute_scores_by_cleaner(replies: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute macro scores per endpoint and cleaner on the same set of latest replies."""
    latest_replies = get_latest_replies(replies).join(examples, "example_id")
    predictions_by_cleaner = map_from_arrays(
        lit(list(CLEANERS)), array(*[cleaner("reply") for cleaner in CLEANERS.values()])
    )
    predictions = latest_replies.select(
        "endpoint_name",
        GROUND_TRUTH_COL,
        explode(predictions_by_cleaner).alias("cleaner", "predicted"),
    )
    return (
        with_scores(predictions, "predicted")
        .groupBy("endpoint_name", "cleaner")
        .agg(
            count("*").alias("example_count"),
            count_if(size("predicted_set") == 0).alias("empty_count"),
            *macro_score_aggs(),
        )
    )
