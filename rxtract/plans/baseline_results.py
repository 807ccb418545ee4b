"""Jobs that load, extend and audit the stored baseline results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxtract.names import BASELINE_ENDPOINT, RESULTS_TABLE
from rxtract.operators import stored_results
from rxtract.sources.dataset import Dataset
from rxtract.sources.result_files import read_result_files, pack_small_files
from rxtract.sources.text_files import file_key, write_text_files
from rxtract.sources.workspace import Workspace

EXTENDED_RESULTS_TABLE = "extended_baseline_results"


def load_stored_baseline(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None, runs: int = 2
) -> DataFrame:
    """Load the stored results into ``baseline_eval_results`` idempotently and return a load report.

    An existing table is not modified, so only the first of the ``runs`` can write. The report
    counts the rows, nulls, empty values, items and characters of each text column.
    """
    workspace = Workspace(spark, namespace)
    results = Dataset(spark, data_dir).stored_results
    for _ in range(runs):
        workspace.create_if_missing(RESULTS_TABLE, results)
    return stored_results.build_load_report(workspace.read(RESULTS_TABLE))


def import_baseline_csv(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Overwrite ``baseline_eval_results`` with records from pipe-delimited result files.

    The exports are staged as files and read back; each record retains its source ``file_id``.
    """
    workspace = Workspace(spark, namespace)
    staging_dir = workspace.new_folder("baseline_exports")
    exports = Dataset(spark, data_dir).table("baseline_exports")
    files = write_text_files(exports, "file_id", "file_text", staging_dir)
    with pack_small_files(spark):
        records = read_result_files(spark, staging_dir).withColumn(
            "file", file_key("path")
        )
        workspace.overwrite(
            RESULTS_TABLE, files.join(records, "file").drop("file", "path")
        )
    return workspace.read(RESULTS_TABLE)


def append_baseline_results(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    endpoint: str = BASELINE_ENDPOINT,
    runs: int = 2,
) -> DataFrame:
    """Backfill a copy of the stored results with any answered evaluation examples it is missing.

    ``origin`` distinguishes stored rows from appended rows. Existing rows are never modified, and
    each of the ``runs`` appends only rows that are not already in the table.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    initial_results = dataset.stored_results.drop("result_id").select(
        lit("stored").alias("origin"), "*"
    )
    workspace.create_if_missing(EXTENDED_RESULTS_TABLE, initial_results)
    for _ in range(runs):
        missing_results = stored_results.build_missing_results(
            workspace.read(EXTENDED_RESULTS_TABLE),
            dataset.eval_examples,
            dataset.replies,
            endpoint,
        )
        workspace.append(
            EXTENDED_RESULTS_TABLE,
            missing_results.withColumn("origin", lit("appended")),
        )
    return workspace.read(EXTENDED_RESULTS_TABLE)


def stored_baseline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored results still match the evaluation split.

    A result is ``current`` unless it is orphaned, is a duplicate, or has a stale sentence or
    ground truth. Evaluation examples without a result are reported as ``not_stored``.
    """
    dataset = Dataset(spark, data_dir)
    return stored_results.audit_results(dataset.stored_results, dataset.eval_examples)
