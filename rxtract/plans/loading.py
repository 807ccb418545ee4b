"""Jobs that load and validate the annotated data."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, isnull, lit, zeroifnull

from rxtract.environment import build_example_tables, set_up
from rxtract.names import (
    EXAMPLE_TABLES,
    INGESTED_TABLES,
    RESULTS_TABLE,
    SPLITS,
    GROUND_TRUTH_COL,
)
from rxtract.operators import annotations
from rxtract.relational.rows import union_all
from rxtract.sources.annotation_files import (
    read_annotation_files,
    write_annotation_files,
)
from rxtract.sources.dataset import Dataset
from rxtract.sources.storage import Scratch
from rxtract.sources.workspace import Workspace


def prepare_environment(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None, runs: int = 2
) -> DataFrame:
    """Set up a namespace and return summary statistics for its three tables.

    Setup is repeated ``runs`` times to simulate several jobs calling it on startup. Returns each
    table's row count, annotated entity count and the number of times it was written.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    write_counts = Counter(
        table for _ in range(runs) for table in set_up(dataset, workspace)
    )
    return union_all(
        workspace.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(array_size(GROUND_TRUTH_COL))).alias("entity_count"),
            lit(write_counts[table]).alias("times_written"),
        )
        for table in (*EXAMPLE_TABLES.values(), RESULTS_TABLE)
    )


def load_annotated_splits(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Overwrite ``train_data`` and ``eval_data`` with each split's sentences and span texts."""
    workspace = Workspace(spark, namespace)
    tables = build_example_tables(Dataset(spark, data_dir))
    workspace.overwrite_all(tables)
    return workspace.read_all(tables)


def ingest_annotation_files(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Ingest JSON Lines annotations into one table per split and quarantine invalid lines.

    The input is staged as files, one directory per split, and read back. Returns one row per
    non-blank line: its sentence and entities, or the raw line if it is invalid.
    """
    workspace = Workspace(spark, namespace)
    staging_dir = workspace.new_folder("annotation_lines")
    lines_df = Dataset(spark, data_dir).table("annotation_lines")
    write_annotation_files(lines_df, staging_dir, SPLITS)

    with Scratch(spark) as scratch:
        parsed_df = scratch.save(read_annotation_files(spark, staging_dir, SPLITS))
        valid_df = parsed_df.filter("accepted").select(
            "split", "sentence", GROUND_TRUTH_COL
        )
        tables = {
            INGESTED_TABLES[split]: valid_df.filter(col("split") == split)
            for split in SPLITS
        }
        tables["ingest_quarantine"] = parsed_df.filter(~col("accepted")).select(
            "split", "bad_line"
        )
        workspace.overwrite_all(tables)
    return workspace.read_all(tables).select(
        "split",
        isnull("bad_line").alias("accepted"),
        "sentence",
        GROUND_TRUTH_COL,
        "bad_line",
    )


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples, mentions and distinct entities in each split."""
    return annotations.summarize_splits(
        Dataset(spark, data_dir).table("annotated_sentences")
    )


def validate_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the annotated records that would load incorrectly or distort scores.

    Records are checked for an unknown split, a blank sentence or null spans. Spans are checked for
    missing text, out-of-bounds offsets, text that does not match the offsets, and duplicates.
    """
    return annotations.find_annotation_problems(
        Dataset(spark, data_dir).table("annotated_sentences")
    )
