"""Synthetic documents, edge cases and helpers for building corpus operator inputs."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxtract.llm.corpus import SCHEMAS
from rxtract.sources.local import create_local_df

SYLLABLES = "ba ce di fo gu ha ki le mo nu pa ri se tu va we yo zi an en".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc variant row node label score ids kept rule host words tokens bad spans".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\f\r ",
    "x",
    "12 34 !?",
    "İSTANBUL ΟΔΟΣ straße e\u0301 ½ ﬁ 😀 漢字かな",
    "a\x00b\x1cc\x85d\xa0e\u2028f\ufeff",
    "it's <|endoftext|>glued<|startoftext|> <|ENDOFTEXT|> I'LL",
    "a" * 3_000,
]


def generate_text(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``."""
    docs = create_local_df(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``label`` columns."""
    return create_local_df(spark, rows, "doc_id bigint, label int")


def collect_column(df: DataFrame, column) -> list:
    """Collect the column's values into a list, preserving row order."""
    return df.select(column).toArrow()[0].to_pylist()


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the corpus tables registered by name."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return conn.sql(query).to_arrow_table()
