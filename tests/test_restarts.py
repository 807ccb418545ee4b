"""Jobs that write tables produce correct results after a crash and on reruns."""

import pytest
from pyspark.sql.functions import col

from rxtract.plans import jobs
from rxtract.plans.sql import load_statements
from rxtract.sources.dataset import Dataset
from rxtract.sources.local import create_local_df
from rxtract.streaming.running import read_input_stream
from rxtract.streaming.sinks import AppendSink, UpsertSink
from rxtract.streaming.training import RunStatuses
from rxtract.tracking.current_values import RunValues
from rxtract.tracking.registry import ModelRegistry
from rxtract.tracking.tracker import Tracker
from tests.awkward import ENDPOINTS, START_TIME, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    crashing,
    unregister_tables,
    run_duckdb_sql,
    write_rows,
    write_tables,
)

JOBS, STATEMENTS = jobs(), load_statements()

# job, workspace method, table, number of successful calls before the crash
CRASH_SCENARIOS = [
    ("load_stored_baseline", "create_if_missing", "baseline_eval_results", 1),
    ("append_baseline_results", "append", "extended_baseline_results", 1),
    ("resumable_batch_inference", "append", "feed_replies", 1),
    ("current_predictions", "overwrite", "current_predictions", 2),
    ("log_run_values", "overwrite", "run_write_ids", 2),
    ("reset_experiment", "overwrite", "experiment_runs", 0),
    ("register_model_versions", "append", "model_versions", 1),
    ("baseline_evaluation", "append", "run_logs", 0),
    ("tuned_evaluation", "append", "run_logs", 1),
    ("train_register_evaluate", "append", "model_versions", 1),
    ("retrain_and_release", "overwrite", "served_versions", 2),
    ("annotations_to_training_files", "append", "chat_train_arrivals", 2),
    ("stream_clean_replies", "append", "cleaned_replies", 2),
    ("stream_extract_entities", "append", "extracted_names", 2),
    ("stream_chat_rows", "append", "chat_eval", 2),
    ("stream_macro_metrics", "overwrite", "running_scores", 2),
    ("stream_model_scores", "overwrite", "example_scores", 2),
    ("stream_daily_quality", "append", "daily_quality_totals", 2),
    ("stream_run_status", "append", "run_status", 2),
    ("stream_training_progress", "append", "training_progress", 2),
]


def test_setup_recovers_from_crash_between_writes(spark, awkward_data, workspace):
    job = JOBS["prepare_environment"]
    namespace = workspace.namespace
    with crashing(workspace, "overwrite", "train_data", after=1):
        job(spark, awkward_data, namespace=namespace)
    expected = run_duckdb_sql(STATEMENTS["prepare_environment"], awkward_data)
    assert_same_rows(job(spark, awkward_data, namespace=namespace), expected)
    rerun_rows = job(spark, awkward_data, namespace=namespace, runs=1).collect()
    assert [row.times_written for row in rerun_rows] == [0, 0, 1]


def test_completed_pipeline_skips_writes_and_retrains_after_reset(
    spark, small_data, workspace
):
    def run_job():
        job = JOBS["train_register_evaluate"]
        return job(
            spark, small_data, namespace=workspace.namespace, experiment="e"
        ).collect()

    def get_data_files():
        tables = spark.catalog.listTables(workspace.namespace)
        return {
            file for table in tables for file in workspace.read(table.name).inputFiles()
        }

    initial_rows = sorted(run_job())
    initial_files = get_data_files()
    assert (sorted(run_job()), get_data_files()) == (initial_rows, initial_files)
    Tracker(workspace).reset_experiment("e")
    assert {row.run_name: row.model_version for row in run_job()} == {
        "baseline": None,
        "lexicon": 2,
    }
    assert ModelRegistry(workspace).versions.count() == 2


def test_resumed_evaluation_scores_saved_replies(
    spark, small_data, empty_data, workspace
):
    job = JOBS["tuned_evaluation"]
    namespace = workspace.namespace
    with crashing(workspace, "overwrite", "tuned_replies", after=1):
        job(spark, small_data, namespace=namespace)
    expected = run_duckdb_sql(STATEMENTS["tuned_evaluation"], small_data)
    assert_same_rows(job(spark, empty_data, namespace=namespace, resume=True), expected)
    fresh_run_rows = job(spark, empty_data, namespace=namespace).collect()
    assert [row.row_count for row in fresh_run_rows] == [0, 0]


def test_overlapping_loads_count_each_write_once(spark, awkward_data, workspace):
    logs_df = Dataset(spark, awkward_data).table("run_logs")
    for batch_df in (logs_df.filter(col("log_id") > 2_000), logs_df.limit(0), logs_df):
        RunValues(workspace).merge(batch_df)
    expected = run_duckdb_sql(STATEMENTS["log_run_values"], awkward_data)
    assert_same_rows(
        workspace.read("run_values").select(expected.column_names), expected
    )


def test_export_overwrites_existing_files(spark, awkward_data, tmp_path, workspace):
    replacement_data = write_tables(
        tmp_path,
        annotated_sentences=[(1, "train", "a\nβ", None)],
        system_prompts=[("standard", "p")],
    )
    for data_dir in (awkward_data, replacement_data, replacement_data):
        JOBS["export_chat_jsonl"](spark, data_dir, namespace=workspace.namespace)
    lines = spark.read.text(
        f"{workspace.location}/exports", recursiveFileLookup=True
    ).collect()
    # Synthetic conversation for this test.
    assert [line.value for line in lines] == [
        '{"messages":[{"role":"system","content":"p"},{"role":"user","content":"a\\nβ"},'
        '{"role":"assistant","content":null}]}'
    ]


def test_stream_ingests_late_files_without_duplicates(
    spark, awkward_data, tmp_path, workspace
):
    replies = generate_edge_case_tables()["model_replies"]
    input_dir = tmp_path / "model_replies.parquet"
    write_rows(tmp_path / "serving_endpoints.parquet", "serving_endpoints", ENDPOINTS)
    for file_index, batch in enumerate((replies[:1_200], replies[800:])):
        unregister_tables(workspace)
        write_rows(input_dir / f"{file_index}.parquet", "model_replies", batch)
        result_df = JOBS["stream_clean_replies"](
            spark, str(tmp_path), namespace=workspace.namespace
        )
    assert_same_rows(
        result_df, run_duckdb_sql(STATEMENTS["stream_clean_replies"], awkward_data)
    )
    assert workspace.read("cleaned_replies").select("batch_id").distinct().count() == 2


def test_single_file_source_allows_appends_but_rejects_deletes(
    spark, tmp_path, workspace
):
    def count_processed_rows(num_rows):
        results = [(row_id, row_id, "s", ["a"], ["a"]) for row_id in range(num_rows)]
        write_rows(tmp_path / "stored_baseline.parquet", "stored_baseline", results)
        scores_df = JOBS["stream_macro_metrics"](
            spark, str(tmp_path), namespace=workspace.namespace
        )
        return scores_df.first().row_count

    assert [count_processed_rows(2), count_processed_rows(12)] == [2, 12]
    with pytest.raises(ValueError, match="have left the input"):
        count_processed_rows(11)


def test_active_stream_updates_run_status_on_late_failure_event(
    spark, tmp_path, workspace
):
    input_dir = tmp_path / "run_events.parquet"
    input_dir.mkdir()
    events = read_input_stream(
        Dataset(spark, str(tmp_path)), "run_events", workspace, files_per_batch=100
    )
    statuses = RunStatuses(workspace)
    query = statuses.job(events).start(every="100 milliseconds")
    observed_statuses = []
    try:
        for event_id, event_type in (
            (2, "COMPLETED"),
            (3, "UPLOADING"),
            (1, "TRAIN_FAILED"),
        ):
            write_rows(
                tmp_path / "draft",
                "run_events",
                [(event_id, 7, START_TIME, START_TIME, event_type, None)],
            )
            (tmp_path / "draft").rename(input_dir / f"{event_id}.parquet")
            # The first call may return based on a directory listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            observed_statuses.append(statuses.read().first().status)
    finally:
        query.stop()
    assert observed_statuses == ["completed", "waiting", "failed"]


def test_stream_preserves_session_config(spark, small_data):
    original_conf = spark.conf.getAll
    JOBS["stream_run_status"](spark, small_data)
    assert spark.conf.getAll == original_conf


def test_replay_completes_partially_written_batch(spark, workspace):
    AppendSink(workspace, "numbers", ["id"]).append(spark.range(2), 0)
    AppendSink(workspace, "numbers", ["id"]).append(spark.range(4), 0)
    assert sorted(row.id for row in workspace.read("numbers").collect()) == [0, 1, 2, 3]


def test_totals_are_correct_after_batch_replay_and_compaction(spark, workspace):
    batches = [[("a", 1), ("b", 1)], [("a", 10), ("a", 10)], [("a", 100), ("c", 5)]]
    for batch_id, amounts in enumerate(batches):
        for _ in range(2):
            sink = UpsertSink(workspace, "totals", ["name"], compact_every=2)
            sink.add(
                create_local_df(spark, amounts, "name string, amount bigint"), batch_id
            )
    assert sorted(sink.read().collect()) == [("a", 121), ("b", 1), ("c", 5)]
    assert workspace.read("totals_changes").count() == 4
