"""Jobs that prepare requests for inference and conversations for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxtract.environment import export_chats, write_chat_tables
from rxtract.names import CHAT_TABLES, SPLITS, STANDARD_PROMPT
from rxtract.operators.chat import build_chat_rows, build_prompt_requests
from rxtract.sources.dataset import Dataset
from rxtract.sources.workspace import Workspace


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a request for every combination of evaluation sentence and prompt."""
    dataset = Dataset(spark, data_dir)
    return build_prompt_requests(dataset.eval_examples, dataset.table("system_prompts"))


def build_chat_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    prompt: str = STANDARD_PROMPT,
) -> DataFrame:
    """Overwrite ``chat_train`` and ``chat_eval`` with one conversation per example.

    Each conversation contains the prompt, the sentence and the annotated entities as a JSON array.
    The row count of each table is logged.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    write_chat_tables(
        workspace, dataset.train_examples, dataset.eval_examples, dataset.prompt(prompt)
    )
    return workspace.read_all(CHAT_TABLES.values())


def export_chat_jsonl(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    prompt: str = STANDARD_PROMPT,
) -> DataFrame:
    """Export each split's conversations as JSON Lines for a training service.

    Always overwrites ``exports/chat_train`` and ``exports/chat_test`` in the namespace. Returns
    the records read back from the files, with a content column for each of the three messages.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    prompt_text = dataset.prompt(prompt)
    chats_by_split = {
        split: build_chat_rows(dataset.examples(split), prompt_text) for split in SPLITS
    }
    content_cols = [
        col("messages")[index]["content"].alias(f"{role}_content")
        for index, role in enumerate(("system", "user", "assistant"))
    ]
    return export_chats(workspace, chats_by_split).select("split", *content_cols)
