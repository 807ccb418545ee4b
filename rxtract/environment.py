"""Set up a project's initial tables and export chat files for training."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rxtract.names import (
    CHAT_TABLES,
    EVAL_SPLIT,
    EXAMPLE_TABLES,
    STREAMING_CHAT_TABLES,
    RESULTS_TABLE,
    TRAIN_SPLIT,
)
from rxtract.operators.chat import build_chat_rows
from rxtract.relational.rows import union_all
from rxtract.session import map_concurrently
from rxtract.sources.chat_files import read_chat_files, write_chat_files
from rxtract.sources.dataset import Dataset
from rxtract.sources.workspace import Workspace

_log = logging.getLogger(__name__)


def build_example_tables(dataset: Dataset) -> dict[str, DataFrame]:
    """Return the ``train_data`` and ``eval_data`` DataFrames, keyed by table name."""
    return {table: dataset.examples(split) for split, table in EXAMPLE_TABLES.items()}


def write_examples_if_missing(dataset: Dataset, workspace: Workspace) -> list[str]:
    """Write both example tables unless ``eval_data`` exists, and return the written table names.

    ``eval_data`` is written last, so an interruption between the writes makes a rerun write both.
    """
    if workspace.exists(EXAMPLE_TABLES[EVAL_SPLIT]):
        return []
    for split in (TRAIN_SPLIT, EVAL_SPLIT):
        workspace.overwrite(EXAMPLE_TABLES[split], dataset.examples(split))
    return list(EXAMPLE_TABLES.values())


def set_up(dataset: Dataset, workspace: Workspace) -> list[str]:
    """Load examples if missing, rebuild stored baseline results, and return written table names."""
    written_tables = write_examples_if_missing(dataset, workspace)
    workspace.rebuild(RESULTS_TABLE, dataset.stored_results)
    return [*written_tables, RESULTS_TABLE]


def write_chat_tables(
    workspace: Workspace, train_df: DataFrame, eval_df: DataFrame, prompt: str | None
) -> None:
    """Overwrite ``chat_train`` and ``chat_eval`` from the given examples, and log row counts."""
    workspace.overwrite_all(
        {
            CHAT_TABLES[split]: build_chat_rows(
                df, prompt, *{"example_id"} & set(df.columns)
            )
            for split, df in ((TRAIN_SPLIT, train_df), (EVAL_SPLIT, eval_df))
        }
    )
    counts = {
        split: workspace.read(table).count() for split, table in CHAT_TABLES.items()
    }
    _log.info("chat records per split: %s", counts)


def export_chats(workspace: Workspace, chats: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite ``exports/chat_<split>`` for each split, then read back and union the exports."""

    def export_split(split: str) -> DataFrame:
        path = workspace.fixed_folder("exports", f"chat_{split}")
        write_chat_files(chats[split], path)
        _log.info("exported the split %s to %s", split, path)
        return read_chat_files(workspace.spark, path).select(
            lit(split).alias("split"), "*"
        )

    return union_all(map_concurrently(workspace.spark, export_split, chats))


def export_chat_tables(workspace: Workspace) -> DataFrame:
    """Export each split's batch and streaming chat tables together using :func:`export_chats`."""

    def read_split(split: str) -> DataFrame:
        tables = [CHAT_TABLES[split], STREAMING_CHAT_TABLES[split]]
        return workspace.read_all(filter(workspace.exists, tables))

    return export_chats(workspace, {split: read_split(split) for split in CHAT_TABLES})
