"""Read and write chat conversations in the JSON Lines format expected by training services."""

from pyspark.sql import DataFrame, SparkSession

CHAT_SCHEMA = "messages array<struct<role: string, content: string>>"


def write_chat_files(chats_df: DataFrame, folder: str) -> None:
    """Overwrite the folder with one UTF-8 ``{"messages": [...]}`` line per conversation.

    Null content is written explicitly. A ``_SUCCESS`` file marks the output as complete.
    """
    writer = chats_df.select("messages").write
    writer.json(folder, mode="overwrite", encoding="UTF-8", ignoreNullFields=False)


def read_chat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read conversations from a folder, failing on malformed lines instead of returning nulls."""
    return spark.read.schema(CHAT_SCHEMA).json(folder, mode="FAILFAST")
