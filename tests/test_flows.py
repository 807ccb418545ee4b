"""Tests for jobs that read upstream jobs' tables. Sentences, entities and replies are synthetic."""

import json
import uuid
from pathlib import Path
from statistics import fmean
from urllib.parse import urlparse

import pytest

from rxtract.plans import evaluation, flows, loading
from rxtract.plans.sql import load_statements
from rxtract.tracking.tracker import Tracker
from tests.awkward import CSV_HEADER
from tests.support import (
    crashing,
    precision_and_recall,
    run_duckdb_sql,
    tokenize_sentence,
    write_tables,
)


def line(sentence, *entities):
    return json.dumps(
        {"sentence": sentence, "spans": [{"text": entity} for entity in entities]}
    )


@pytest.fixture
def project(tmp_path):
    records = [
        "Alvo and beza|[alvo, beza]|[beza, and]",
        *["alvo|[alvo]|[]"] * 2,
        "|[x]|[x]",
    ]
    return write_tables(
        tmp_path,
        annotated_sentences=[(1, "train", "alvo alvo alvo", [{"text": "alvo"}])],
        annotation_lines=[
            (1, "train", line("beza beza beza alvo alvo alvo alvo", "Beza")),
            (2, "test", line("arrived")),
            (3, "train", "{broken"),
        ],
        baseline_exports=[(1, "results", "\n".join([CSV_HEADER, *records]))],
        incoming_sentences=[
            (0, None, None, None, "Alvo BEZA beza"),
            (1, None, None, None, None),
        ],
        system_prompts=[("standard", "p ")],
    )


def test_imports_files_and_logs_scores_end_to_end(
    spark, project, workspace, tmp_path_factory
):
    def evaluate(**options):
        job = flows.evaluate_on_imported_baseline
        return sorted(
            job(spark, project, namespace=workspace.namespace, **options).collect()
        )

    expected_baseline = ("baseline", None, 4, 0.375, 0.375, 0, 0)
    assert evaluate() == [
        expected_baseline,
        ("lexicon", 1, 4, 0.75, 0.625, 0.375, 0.25),
    ]

    def first_two_words(request):
        (call_log_dir / uuid.uuid4().hex).touch()
        return repr(request.split()[:2])

    call_log_dir = tmp_path_factory.mktemp("calls")
    with crashing(workspace, "append", "run_logs", after=0):
        evaluate(model=first_two_words)
    expected_text_model = ("text_model", None, 4, 0.375, 0.625, 0, 0.25)
    assert evaluate(model=first_two_words) == [expected_baseline, expected_text_model]
    assert len(list(call_log_dir.iterdir())) == 3


def test_logged_scores_match_python_reference(spark, small_data, workspace):
    job = flows.evaluate_on_imported_baseline
    result_df = job(spark, small_data, namespace=workspace.namespace)
    lexicon = set(
        run_duckdb_sql(load_statements()["fit_lexicon"], small_data)[
            "token"
        ].to_pylist()
    )
    scores = [
        precision_and_recall(lexicon.intersection(tokenize_sentence(sentence)), labels)
        for _, sentence, labels, _ in workspace.read("baseline_eval_results").collect()
    ]
    logged_metrics = result_df.filter("run_name = 'lexicon'").first()
    assert logged_metrics[2:5] == pytest.approx(
        (len(scores), *map(fmean, zip(*scores)))
    )


def test_empty_import_returns_null_scores(spark, empty_data):
    assert sorted(flows.evaluate_on_imported_baseline(spark, empty_data).collect()) == [
        ("baseline", None, 0, None, None, None, None),
        ("lexicon", 1, 0, None, None, None, None),
    ]


def test_release_updates_endpoint_version_only_when_forced(spark, project, workspace):
    def release(**options):
        job = flows.retrain_and_release
        return sorted(
            job(spark, project, namespace=workspace.namespace, **options).collect()
        )

    assert release(then_force=False) == [
        (0, 1, 1, ["Alvo"], [], []),
        (1, 1, 1, [], [], []),
    ]
    assert release() == [
        (0, 1, 2, ["BEZA", "beza"], ["beza"], ["alvo"]),
        (1, 1, 2, [], [], []),
    ]


def test_export_includes_streamed_and_ingested_annotations(spark, project, workspace):
    loading.ingest_annotation_files(spark, project, namespace=workspace.namespace)
    flows.annotations_to_training_files(
        spark,
        project,
        namespace=workspace.namespace,
        eval_tables=("eval_data", "ingested_test"),
    )
    files = Path(urlparse(workspace.location).path, "exports", "chat_test").glob(
        "part-*"
    )
    chats = [
        json.loads(text) for file in files for text in file.read_text().splitlines()
    ]
    assert [chat["messages"][1]["content"] for chat in chats] == ["arrived"] * 2


def test_tuned_evaluation_does_not_modify_baseline_run(spark, small_data, workspace):
    def collect_logs():
        return sorted(Tracker(workspace).logs.collect())

    evaluation.baseline_evaluation(spark, small_data, namespace=workspace.namespace)
    baseline_logs = collect_logs()
    evaluation.tuned_evaluation(spark, small_data, namespace=workspace.namespace)
    assert [
        row for row in collect_logs() if row.run_id == baseline_logs[0].run_id
    ] == baseline_logs
