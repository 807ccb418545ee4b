"""Test helpers for writing small datasets, running SQL, simulating crashes and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxtract.sources.dataset import SCHEMAS
from rxtract.sources.workspace import Workspace


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows of an input table as one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def run_duckdb_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered by name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(query).to_arrow_table()


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_span_texts(example: dict) -> list[str | None]:
    """Return the text of each span in an annotated sentence."""
    return [span and span["text"] for span in example["spans"] or []]


def to_normalized_set(items: Iterable[str | None] | None) -> set[str]:
    """Lowercase and deduplicate items for scoring, mapping nulls to ``"none"``."""
    return {"none" if item is None else item.lower() for item in items or []}


def precision_and_recall(predicted, ground_truth) -> tuple[float, float]:
    """Return the set-based precision and recall of a single prediction."""
    predicted = to_normalized_set(predicted)
    ground_truth = to_normalized_set(ground_truth)
    true_positives = len(predicted & ground_truth)
    return true_positives / max(len(predicted), 1), true_positives / max(
        len(ground_truth), 1
    )


def tokenize_sentence(sentence: str | None) -> list[str]:
    """Lowercase a sentence and split it on ASCII whitespace."""
    return re.findall(r"\S+", (sentence or "").lower(), re.ASCII)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def crashing(
    workspace: Workspace, method: str, table: str, *, after: int
) -> Iterator[None]:
    """Inject and expect a crash once ``after`` calls to a workspace method on a table complete.

    ``after=0`` crashes before the first call. The catalog is then cleared to simulate a restart.
    """
    original, calls = getattr(Workspace, method), []

    def inject_failure(self, name, *args, **kwargs):
        if not name.startswith(table):
            return original(self, name, *args, **kwargs)
        if after:
            calls.append(original(self, name, *args, **kwargs))
        if len(calls) >= after:
            raise RuntimeError("staged crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(Workspace, method, inject_failure)
        yield
    unregister_tables(workspace)


def unregister_tables(workspace: Workspace) -> None:
    """Remove the namespace's tables and views from the catalog, but leave their files."""
    for table in workspace.spark.catalog.listTables(workspace.namespace):
        object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
        workspace.spark.sql(f"DROP {object_type} {workspace.qualified(table.name)}")


def collect_rows(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of dictionaries."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def _sort_key(row: dict) -> tuple:
    exact_values = [
        _normalize_value(value)
        for value in row.values()
        if not isinstance(value, float)
    ]
    rounded_floats = [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]
    return repr(exact_values), repr(rounded_floats)


def _normalize_value(value):
    return value.timestamp() if isinstance(value, datetime) else value


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
