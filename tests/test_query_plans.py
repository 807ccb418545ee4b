"""Tests for the query plan properties that jobs need to scale to any input size."""

import re
from inspect import signature

import pytest

from rxtract.plans import jobs
from rxtract.plans.sql import load_statements
from rxtract.relational import joins, words
from rxtract.streaming.deliveries import deduplicate_stream
from rxtract.streaming.running import StreamJob
from tests.support import assert_same_rows, get_executed_plan, run_duckdb_sql

JOBS, STATEMENTS = jobs(), load_statements()
REPORT_JOBS = [
    name for name, job in JOBS.items() if "namespace" not in signature(job).parameters
]


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(configure, many_partitions, monkeypatch):
    configure({"spark.sql.maxMetadataStringLength": 2_000})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(words, "MAX_COMMON_WORDS", 22)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_plan_avoids_cross_joins_unbounded_broadcasts_and_row_wise_udfs(
    spark, small_data, name
):
    plan = get_physical_plan(JOBS[name](spark, small_data))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
    # Only the common-words table may be broadcast regardless of its source's size.
    assert plan.count("BroadcastExchange") == len(
        re.findall("FileScan .*settled", plan)
    )
    assert plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    "name",
    ["row_metrics", "entity_confusion", "false_positive_causes", "build_prompts"],
)
def test_row_wise_jobs_do_not_shuffle(spark, small_data, name):
    assert "Exchange" not in get_physical_plan(JOBS[name](spark, small_data))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(JOBS["compare_models"](spark, small_data))
    for pushed_filter in ("status_code,200", "prompt_name,standard", "split,test"):
        assert f"EqualTo({pushed_filter})" in plan
    assert "spans:array<struct<text:string>>" in plan
    assert not re.search("latency_ms|sentence:", plan)


def test_rank_limit_is_applied_before_shuffle(spark, small_data):
    plan = get_physical_plan(JOBS["top_errors_by_endpoint"](spark, small_data))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    ("name", "tables"), [("training_plateau", 1), ("endpoint_token_cost", 2)]
)
def test_each_large_table_is_scanned_once(spark, small_data, name, tables):
    assert get_executed_plan(JOBS[name](spark, small_data)).count("FileScan") == tables


def test_join_does_not_shuffle_bucketed_table(spark, workspace):
    labels_df = workspace.bucketed_copy(
        "truth", spark.range(50).selectExpr("id", "-id AS label"), "id"
    )
    joined_df = (
        spark.range(20).selectExpr("id % 9 AS id").distinct().join(labels_df, "id")
    )
    assert (
        get_executed_plan(joined_df).count("Exchange") == 1 and joined_df.count() == 9
    )


def test_stream_deduplication_distributes_hot_key_without_python_udfs(
    spark, workspace, tmp_path
):
    duplicates_df = spark.range(0, 4_000, 1, 8).selectExpr("greatest(id, 3000) AS id")
    duplicates_df.write.parquet(f"{tmp_path}/in")
    deduplicated_df = deduplicate_stream(
        spark.readStream.schema("id long").parquet(f"{tmp_path}/in"), "id"
    )
    batch_counts = []
    job = StreamJob(
        workspace,
        "copies",
        deduplicated_df,
        lambda batch_df, _: batch_counts.append(batch_df.count()),
    )
    query = job.start()
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert batch_counts == [1_000] and not re.search("Arrow|Python", plan)
    assert "reader" in re.findall("Exchange.*", plan)[-1]


@pytest.mark.parametrize(
    "name",
    [
        "side_by_side",
        "lexicon_inference",
        "lexicon_cross_validation",
        "drug_mention_index",
        "model_version_trend",
        "register_model_versions",
        "stream_daily_quality",
        "stream_extract_entities",
        "stream_training_progress",
    ],
)
def test_salting_hot_keys_preserves_results(spark, awkward_data, monkeypatch, name):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 1)
    assert_same_rows(
        JOBS[name](spark, awkward_data), run_duckdb_sql(STATEMENTS[name], awkward_data)
    )


@pytest.mark.parametrize(
    ("name", "options"),
    [("train_tagger_epochs", {"epochs": 2}), ("learned_entity_tagger", {})],
)
def test_training_results_match_with_and_without_broadcast(
    spark, small_data, monkeypatch, name, options
):
    shuffled_df = JOBS[name](spark, small_data, **options)
    monkeypatch.undo()
    assert_same_rows(shuffled_df, JOBS[name](spark, small_data, **options))
