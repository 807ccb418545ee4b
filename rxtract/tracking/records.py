"""Workspace tracking tables, which share their schemas with the input tables of the same names."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from rxtract.sources.dataset import SCHEMAS
from rxtract.sources.local import create_local_df
from rxtract.sources.workspace import Workspace

RUNS = "experiment_runs"
LOGS = "run_logs"
VERSIONS = "model_versions"


def read_records(workspace: Workspace, table: str) -> DataFrame:
    """Read a tracking table, or return an empty DataFrame if it does not exist yet."""
    if workspace.exists(table):
        return workspace.read(table)
    return create_local_df(workspace.spark, [], SCHEMAS[table])


def append_records(workspace: Workspace, table: str, rows: list[tuple]) -> None:
    """Append a few rows as a single file, so that the write is atomic."""
    workspace.append(
        table, create_local_df(workspace.spark, rows, SCHEMAS[table]).coalesce(1)
    )


def now() -> datetime:
    """Return the current UTC time for timestamping new records."""
    return datetime.now(timezone.utc)
