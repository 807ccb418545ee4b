"""Jobs that run model inference and track the resulting predictions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rxtract.functions.prompts import format_unquoted_reply
from rxtract.inference.batch import (
    ROWS_PER_COMMIT,
    TextModel,
    get_pending_rows,
    run_inference,
)
from rxtract.inference.endpoint import (
    ENDPOINT_ERRORS,
    ChatEndpoint,
    EndpointUnavailableError,
    with_rate_limit,
)
from rxtract.inference.offline import long_words
from rxtract.models.capitals import capitalised_tokens
from rxtract.names import BASELINE_ENDPOINT, SECOND_LOAD_START, STANDARD_PROMPT
from rxtract.operators import predictions
from rxtract.relational.rows import split_at_timestamp
from rxtract.sources.dataset import Dataset
from rxtract.sources.partitioned import NUM_PARTITIONS, PartitionedTable
from rxtract.sources.workspace import Workspace, table_name

FEED_REPLIES = "feed_replies"
CURRENT_PREDICTIONS = "current_predictions"


def rule_baseline_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each evaluation sentence's capitalised tokens and format them as a baseline reply."""
    examples_df = Dataset(spark, data_dir).eval_examples
    reply = when(col("sentence").isNotNull(), format_unquoted_reply("predicted"))
    return examples_df.withColumn("predicted", capitalised_tokens("sentence")).select(
        "example_id", "predicted", reply.alias("reply")
    )


def resumable_batch_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    model: TextModel = long_words,
    prompt: str = STANDARD_PROMPT,
    rows_per_wave: int = ROWS_PER_COMMIT,
    restart_after: int = 1,
) -> DataFrame:
    """Apply a text model to every incoming sentence and save each result exactly once.

    Results are committed in batches of ``rows_per_wave``, and only sentences missing from
    ``feed_replies`` are sent. To demonstrate that restarts are safe, the job stops and resumes
    after ``restart_after`` batches; set it to 0 to run without interruption.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    feed_df = dataset.table("incoming_sentences")
    inference_args = (
        workspace,
        FEED_REPLIES,
        feed_df,
        "sentence_id",
        model,
        dataset.prompt(prompt),
    )
    if restart_after:
        run_inference(
            *inference_args, rows_per_wave=rows_per_wave, stop_after=restart_after
        )
    run_inference(*inference_args, rows_per_wave=rows_per_wave)
    return workspace.read(FEED_REPLIES).drop("error")


def served_model_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str,
    namespace: str | None = None,
    endpoint: str = BASELINE_ENDPOINT,
    prompt: str = STANDARD_PROMPT,
    token_variable: str | None = None,
    callers: int = 8,
    rows_per_wave: int = ROWS_PER_COMMIT,
    client: Callable[[str, str, str | None], TextModel] = ChatEndpoint,
) -> DataFrame:
    """Send each evaluation sentence, untruncated, to a chat endpoint and save each raw reply once.

    ``callers`` concurrent tasks post to ``url`` and share the endpoint's provisioned tokens per
    second. Only requests that the endpoint rejects as invalid are saved as failed. A bad URL or
    auth token fails the job immediately. If the endpoint stays unavailable for some sentences, the
    job saves the other replies and then raises; rerun it in the same namespace to retry the rest.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    endpoint_config = dataset.endpoint(endpoint)
    if endpoint_config is None:
        raise ValueError(f"{endpoint!r} is not in service")
    chat_client = client(url, endpoint_config.model_name, token_variable)
    model = with_rate_limit(chat_client, endpoint_config.max_tokens_per_s, callers)

    table = table_name("replies", endpoint, prompt)
    inference_args = (workspace, table, dataset.eval_examples, "example_id")
    options = {
        "rows_per_wave": rows_per_wave,
        "callers": callers,
        "errors": ENDPOINT_ERRORS,
    }
    run_inference(*inference_args, model, dataset.prompt(prompt), **options)
    if pending_count := get_pending_rows(*inference_args).count():
        raise EndpointUnavailableError(
            f"{pending_count} sentences are still open in {workspace.namespace}"
        )
    return workspace.read(table)


def pending_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each endpoint's pending evaluation examples, with its failed calls."""
    dataset = Dataset(spark, data_dir)
    return predictions.find_unanswered_examples(
        dataset.replies, dataset.endpoints, dataset.eval_examples
    )


def current_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    second_load_from: str = SECOND_LOAD_START,
    partitions: int = NUM_PARTITIONS,
) -> DataFrame:
    """Upsert the request log into a table of the latest prediction per endpoint and example.

    The log is merged in two batches, split on ``logged_at``. Batches may arrive out of order or be
    replayed, and an interrupted batch leaves the table unchanged. Each batch rewrites only the
    affected partitions.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    table = PartitionedTable(workspace, CURRENT_PREDICTIONS, ["example_id"], partitions)
    for batch_df in split_at_timestamp(dataset.replies, "logged_at", second_load_from):
        table.upsert(
            predictions.get_latest_predictions(batch_df, dataset.endpoints),
            predictions.only_latest,
        )
    return table.read()


def preview_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    endpoint: str = BASELINE_ENDPOINT,
    size: int = 20,
) -> DataFrame:
    """Return the first ``size`` evaluation examples by ID with an endpoint's latest raw reply."""
    dataset = Dataset(spark, data_dir)
    return predictions.preview_replies(
        dataset.eval_examples, dataset.replies, endpoint, size
    )
