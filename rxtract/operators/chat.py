"""Build inference requests and chat-format training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

from rxtract.functions.prompts import build_chat_messages, request_text
from rxtract.names import GROUND_TRUTH_COL
from rxtract.relational.settings import cross_join_settings


def build_chat_rows(
    examples: DataFrame, prompt: str | None, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` and the fine-tuning chat ``messages`` for each example."""
    return examples.select(
        *keep_cols,
        build_chat_messages(lit(prompt), "sentence", GROUND_TRUTH_COL).alias("messages")
    )


def build_prompt_requests(examples: DataFrame, prompts: DataFrame) -> DataFrame:
    """Build the request text for every example and prompt, with its length in code points."""
    example_prompts = cross_join_settings(
        examples.select("example_id", "sentence"), prompts
    )
    return example_prompts.select(
        "example_id",
        "prompt_name",
        request_text("prompt_text", "sentence").alias("request_text"),
    ).withColumn("request_chars", length("request_text"))
