"""Append-only streaming jobs that write one output row per input record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rxtract.functions.cleaning import parse_reply_by_model_kind
from rxtract.models import lexicon
from rxtract.names import STREAMING_CHAT_TABLES
from rxtract.operators.chat import build_chat_rows
from rxtract.operators.predictions import is_successful, with_model_kind
from rxtract.relational.joins import fits_broadcast
from rxtract.session import configured, map_concurrently
from rxtract.sources.annotation_files import parse_annotations
from rxtract.sources.storage import Scratch
from rxtract.sources.workspace import Workspace
from rxtract.streaming.deliveries import deduplicate_stream, build_hot_id_predicate
from rxtract.streaming.running import StreamJob
from rxtract.streaming.sinks import AppendSink

CLEANED_REPLIES_TABLE = "cleaned_replies"
EXTRACTED_NAMES_TABLE = "extracted_names"
QUARANTINED_LINES_TABLE = "quarantined_lines"

# With one group per sentence, the partial and final hash aggregates would each fall back to a sort.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def clean_replies(
    workspace: Workspace,
    replies_df: DataFrame,
    endpoints_df: DataFrame,
    backlog_df: DataFrame | None = None,
) -> StreamJob:
    """Clean successful replies from known endpoints and append them to ``cleaned_replies``.

    For a job that will only be drained, passing ``backlog_df`` makes deduplication cheaper.
    """
    columns = ["reply_id", "endpoint_name", "example_id"]
    calls_df = with_model_kind(
        replies_df.filter(is_successful()).select(*columns, "reply"), endpoints_df
    )
    is_hot = build_hot_id_predicate(
        workspace, CLEANED_REPLIES_TABLE, "reply_id", backlog_df
    )
    cleaned_df = deduplicate_stream(calls_df, "reply_id", is_hot).select(
        *columns, parse_reply_by_model_kind("reply", "model_kind").alias("predicted")
    )
    sink = AppendSink(workspace, CLEANED_REPLIES_TABLE, ["reply_id"])
    return StreamJob(workspace, CLEANED_REPLIES_TABLE, cleaned_df, sink.append)


def extract_names(
    workspace: Workspace,
    sentences_df: DataFrame,
    lexicon_df: DataFrame,
    backlog_df: DataFrame | None = None,
) -> StreamJob:
    """Append the names that a saved lexicon finds in each sentence to ``extracted_names``.

    For a job that will only be drained, passing ``backlog_df`` makes deduplication cheaper.
    """
    columns = ["sentence_id", "article_id", "published_at"]
    sink = AppendSink(workspace, EXTRACTED_NAMES_TABLE, ["sentence_id"])
    single_pass = fits_broadcast(lexicon_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(workspace.spark) as scratch, configured(
            batch_df.sparkSession, _SORT_AGGREGATE_CONF
        ):
            # A large lexicon needs two passes, so materialize the batch to update state only once.
            input_df = batch_df if single_pass else scratch.save(batch_df)
            names_df = lexicon.predict(
                input_df,
                lexicon_df,
                columns,
                scratch,
                single_pass,
                gather_apart=single_pass,
            )
            sink.append(names_df, batch_id)

    is_hot = build_hot_id_predicate(
        workspace, EXTRACTED_NAMES_TABLE, "sentence_id", backlog_df
    )
    deduplicated_df = deduplicate_stream(
        sentences_df.select(*columns, "sentence"), "sentence_id", is_hot
    )
    return StreamJob(workspace, EXTRACTED_NAMES_TABLE, deduplicated_df, write_batch)


def append_to_chat_tables(
    workspace: Workspace, lines_df: DataFrame, prompt: str | None
) -> StreamJob:
    """Append each valid annotation line to its split's chat table, and quarantine the rest."""
    sinks = {
        name: AppendSink(workspace, name, ["line_id"])
        for name in (*STREAMING_CHAT_TABLES.values(), QUARANTINED_LINES_TABLE)
    }
    target_table = lit(QUARANTINED_LINES_TABLE)
    for split, name in STREAMING_CHAT_TABLES.items():
        target_table = when(col("accepted") & (col("split") == split), name).otherwise(
            target_table
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_to_table(name: str) -> None:
            content_col = "json_line" if name == QUARANTINED_LINES_TABLE else "messages"
            output_df = batch_df.filter(col("table") == name).select(
                "line_id", "split", content_col
            )
            sinks[name].append(output_df, batch_id)

        batch_df.persist()
        try:
            map_concurrently(batch_df.sparkSession, append_to_table, sinks)
        finally:
            batch_df.unpersist()

    parsed_df = parse_annotations(lines_df.withColumn("line", col("json_line")), "line")
    chats_df = build_chat_rows(
        parsed_df.withColumn("table", target_table), prompt, *lines_df.columns, "table"
    )
    return StreamJob(workspace, "chat_arrivals", chats_df, write_batch)
