"""Derive each model's latest prediction per example from the request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from rxtract.functions.cleaning import parse_reply_by_model_kind
from rxtract.functions.text import empty_string_array
from rxtract.names import BASELINE_KIND, STANDARD_PROMPT, STATUS_OK, GROUND_TRUTH_COL
from rxtract.operators.scoring import with_scores
from rxtract.relational.joins import join_skewed
from rxtract.relational.rows import get_latest_per_key
from rxtract.relational.settings import cross_join_settings, with_setting

# example_id comes first: rows are sorted by these keys, and integers compare faster than strings.
PREDICTION_KEY = ["example_id", "endpoint_name"]
REPLY_ORDER = ["requested_at", "reply_id"]


def is_successful() -> Column:
    """Return a predicate matching successful calls, including those with a null reply."""
    return col("status_code") == STATUS_OK


def answers(replies: DataFrame, prompt: str = STANDARD_PROMPT) -> DataFrame:
    """Filter to successful calls that used ``prompt`` and have a non-null ``example_id``."""
    is_example_request = (col("prompt_name") == prompt) & col("example_id").isNotNull()
    return replies.filter(is_successful() & is_example_request)


def deduplicate_calls(replies: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``reply_id`` and ``columns``, dropping duplicate log records."""
    return replies.select("reply_id", *columns).distinct()


def with_model_kind(rows: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Add ``model_kind``, dropping rows whose endpoint is not in ``endpoints``."""
    return with_setting(rows, endpoints, "endpoint_name", "model_kind")


def filter_untuned_models(rows: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Filter to rows from configured endpoints that serve a prompt-only model."""
    return with_model_kind(rows, endpoints.filter(col("model_kind") == BASELINE_KIND))


def only_latest(rows: DataFrame) -> DataFrame:
    """Return the latest row per endpoint and example by request time, breaking ties by reply ID."""
    return get_latest_per_key(rows, PREDICTION_KEY, REPLY_ORDER)


def get_latest_replies(
    replies: DataFrame, prompt: str = STANDARD_PROMPT, *extra_cols: Column
) -> DataFrame:
    """Return the latest successful reply per endpoint and example, including ``extra_cols``."""
    successful_replies = answers(replies, prompt)
    return only_latest(
        successful_replies.select(*PREDICTION_KEY, *REPLY_ORDER, "reply", *extra_cols)
    )


def with_latest_reply(
    rows: DataFrame,
    id_col: str,
    replies: DataFrame,
    endpoint: str,
    prompt: str = STANDARD_PROMPT,
) -> DataFrame:
    """Add the endpoint's latest successful ``reply`` per example and an ``answered`` flag.

    Unless ``id_col`` is ``example_id``, many rows may share an example, so the join handles skew.
    """
    latest_replies = get_latest_replies(
        replies.filter(col("endpoint_name") == endpoint), prompt
    )
    reply_lookup = latest_replies.select(
        "example_id", "reply", lit(True).alias("answered")
    )
    if id_col == "example_id":
        joined = rows.join(reply_lookup, "example_id", "left")
    else:
        joined = join_skewed(rows, reply_lookup, "example_id", id_col, "left")
    return joined.select(
        *rows.columns, "reply", isnotnull("answered").alias("answered")
    )


def with_prediction(rows: DataFrame) -> DataFrame:
    """Replace ``reply`` with a non-null ``predicted`` array, parsed according to ``model_kind``."""
    parsed = coalesce(
        parse_reply_by_model_kind("reply", "model_kind"), empty_string_array()
    )
    return rows.withColumn("predicted", parsed).drop("reply")


def get_latest_predictions(replies: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the latest prediction per configured endpoint and example, even for unknown IDs."""
    predictions = with_prediction(
        with_model_kind(get_latest_replies(replies), endpoints)
    )
    return predictions.select(
        "endpoint_name", "example_id", "reply_id", "requested_at", "predicted"
    )


def scored_predictions(
    replies: DataFrame, endpoints: DataFrame, examples: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Join each configured endpoint's latest predictions to ``examples`` and score them.

    The log is deduplicated first, so a frequently requested example joins to its ground truth once
    per endpoint and only the latest replies are parsed. ``extra_cols`` are log columns to retain.
    """
    latest_replies = with_model_kind(
        get_latest_replies(replies, STANDARD_PROMPT, *extra_cols), endpoints
    )
    return with_scores(
        with_prediction(latest_replies.join(examples, "example_id")), "predicted"
    )


def find_unanswered_examples(
    replies: DataFrame, endpoints: DataFrame, examples: DataFrame
) -> DataFrame:
    """Return (endpoint, example) pairs with no successful reply, summarising their failed attempts.

    Examples with a null sentence are excluded.
    """
    calls = replies.filter(col("prompt_name") == STANDARD_PROMPT)
    # Successful calls map to null, so each pair's successes are deduplicated before the shuffle.
    failure = when(~is_successful(), struct(*REPLY_ORDER, "status_code")).alias(
        "failure"
    )
    attempts = (
        calls.select(*PREDICTION_KEY, failure)
        .distinct()
        .groupBy(*PREDICTION_KEY)
        .agg(
            bool_or(col("failure").isNull()).alias("done"),
            count("failure").alias("attempt_count"),
            F.max("failure").alias("last"),
        )
    )
    eligible_examples = examples.filter(col("sentence").isNotNull()).select(
        "example_id"
    )
    expected_pairs = cross_join_settings(
        eligible_examples, endpoints.select("endpoint_name")
    )
    return (
        expected_pairs.join(attempts, PREDICTION_KEY, "left")
        .filter(~col("done").eqNullSafe(True))
        .select(
            "endpoint_name",
            "example_id",
            zeroifnull("attempt_count").alias("attempt_count"),
            col("last.status_code").alias("last_status_code"),
            col("last.requested_at").alias("last_requested_at"),
        )
    )


def preview_replies(
    examples: DataFrame, replies: DataFrame, endpoint: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` examples by ID, with a row number and the endpoint's raw reply."""
    ids = [
        row.example_id
        for row in examples.select("example_id").orderBy("example_id").take(limit)
    ]
    # A literal IN filter is pushed down to both scans, letting them skip most files.
    id_filter = col("example_id").isin(ids)
    preview = with_latest_reply(
        examples.filter(id_filter), "example_id", replies.filter(id_filter), endpoint
    )
    row_no = array_position(lit(ids).cast("array<bigint>"), col("example_id")).cast(
        "int"
    )
    return preview.select(
        row_no.alias("row_no"), "example_id", "sentence", GROUND_TRUTH_COL, "reply"
    )
