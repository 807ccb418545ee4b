"""Tests that streams drop all duplicates but pre-deduplicate only hot keys. Data is synthetic."""

import os
import re

import pytest

from rxtract.plans.streams import stream_extract_entities
from rxtract.sources.dataset import Dataset
from rxtract.streaming import deliveries, extraction
from rxtract.streaming.running import StreamJob, estimate_backlog, read_input_stream
from rxtract.streaming.sinks import AppendSink
from tests.awkward import START_TIME
from tests.support import write_rows


@pytest.fixture(autouse=True)
def few_copies_are_hot(monkeypatch):
    monkeypatch.setattr(deliveries, "MIN_HOT_COPIES", 10)


@pytest.fixture
def data(spark, tmp_path):
    endpoints = [("plain", "baseline", "model", None, None, False)]
    write_rows(tmp_path / "serving_endpoints.parquet", "serving_endpoints", endpoints)
    examples = [
        (example_id, "train", "take zorin", [(0, "zorin", 5, 10)])
        for example_id in range(3)
    ]
    write_rows(
        tmp_path / "annotated_sentences.parquet", "annotated_sentences", examples
    )
    return Dataset(spark, str(tmp_path))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds files to an input table, with mtimes one minute apart."""

    def add_file(table, rows):
        table_dir = tmp_path / f"{table}.parquet"
        file_index = len(list(table_dir.glob("*")))
        write_rows(table_dir / f"{file_index}.parquet", table, rows)
        os.utime(
            table_dir / f"{file_index}.parquet",
            (START_TIME.timestamp() + 60 * file_index,) * 2,
        )

    return add_file


def calls(ids, reply="[a, b]", status=200):
    return [
        (
            n,
            None,
            "plain",
            None,
            START_TIME,
            START_TIME,
            status,
            None,
            None,
            None,
            reply,
        )
        for n in ids
    ]


def sentences(texts):
    return [(sentence_id, None, None, START_TIME, text) for sentence_id, text in texts]


def run_cleaning_stream(dataset, workspace, *, look_ahead=True):
    stream_df = read_input_stream(
        dataset, "model_replies", workspace, files_per_batch=100
    )
    backlog_df = estimate_backlog(
        dataset, "model_replies", workspace, extraction.CLEANED_REPLIES_TABLE
    )
    job = extraction.clean_replies(
        workspace, stream_df, dataset.endpoints, backlog_df if look_ahead else None
    )
    return drain_and_count_state_entries(job)


def drain_and_count_state_entries(job):
    """Drain the job and return the sorted per-operator counts of state rows updated last batch."""
    query = job.start()
    query.awaitTermination()
    return sorted(
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    )


def cleaned(workspace):
    cleaned_df = workspace.read(extraction.CLEANED_REPLIES_TABLE).orderBy("reply_id")
    return cleaned_df.select("reply_id", "predicted").collect()


def test_pre_deduplicates_only_hot_and_null_ids_per_partition(data, deliver, workspace):
    for ids in (range(60), range(40, 100)):
        deliver("model_replies", calls([*ids, *[7] * 30, None, None]))
    n_partitions = 2
    assert run_cleaning_stream(data, workspace) == [len([7, None]) * n_partitions, 101]
    assert cleaned(workspace) == [(n, ["a", "b"]) for n in (None, *range(100))]


@pytest.mark.parametrize("looks", [(True, True, False), (False, True, True)])
def test_drops_duplicates_when_hot_keys_change_between_runs(
    data, deliver, workspace, looks
):
    edge_case_calls = [
        *calls([3, 3], reply=None),
        *calls([4], reply=""),
        *calls([5] * 20, status=500),
    ]
    id_batches = ([1] * 20 + [2, None], [2] * 20 + [1, None], [1, 2, 6])
    for ids, look_ahead in zip(id_batches, looks, strict=True):
        deliver("model_replies", calls(ids) + edge_case_calls)
        run_cleaning_stream(data, workspace, look_ahead=look_ahead)
    entities = ["a", "b"]
    assert cleaned(workspace) == [
        (None, entities),
        (1, entities),
        (2, entities),
        (3, None),
        (4, []),
        (6, entities),
    ]


def test_backlog_estimate_starts_at_last_batch(data, deliver, workspace):
    for reply_id in (1, 2):
        deliver("model_replies", calls([reply_id]))
        run_cleaning_stream(data, workspace)
    deliver("model_replies", calls([3] * 20 + [4]))
    backlog_df = estimate_backlog(
        data, "model_replies", workspace, extraction.CLEANED_REPLIES_TABLE
    )
    assert {row.reply_id for row in backlog_df.collect()} == {2, 3, 4}
    assert run_cleaning_stream(data, workspace) == [1, 2]


def test_extraction_uses_one_state_row_per_sentence_and_one_sort(
    data, deliver, monkeypatch
):
    plans = []
    state_row_counts = []
    original_append = AppendSink.append

    def capture_plan_and_append(sink, batch_df, batch_id):
        plans.append(batch_df._jdf.queryExecution().executedPlan().toString())
        original_append(sink, batch_df, batch_id)

    monkeypatch.setattr(AppendSink, "append", capture_plan_and_append)
    monkeypatch.setattr(
        StreamJob,
        "drain",
        lambda job: state_row_counts.extend(drain_and_count_state_entries(job)),
    )
    deliver("incoming_sentences", sentences([(1, "take Zorin")]))
    assert stream_extract_entities(data.spark, data.folder).first().predicted == [
        "Zorin"
    ]
    (plan,) = plans
    assert state_row_counts == [0, 1]
    operators = re.findall(
        r"ObjectHashAggregate|Sort\b|Exchange hash|BroadcastHashJoin", plan
    )
    assert operators == ["Sort", "Exchange hash", "BroadcastHashJoin"]


def test_extracts_entities_once_for_edge_case_hot_key_and_late_sentences(data, deliver):
    texts = {
        None: "zorin",
        1: None,
        2: "",
        3: " \t",
        4: "no name",
        5: "\nZORIN or\x0bzorin Zorin ",
    }
    deliver("incoming_sentences", sentences([*texts.items(), *[(5, texts[5])] * 30]))
    deliver("incoming_sentences", sentences([*texts.items(), (6, "zorin\xa0zorin")]))
    actual = (
        stream_extract_entities(data.spark, data.folder)
        .orderBy("sentence_id")
        .collect()
    )
    expected_entities = {None: ["zorin"], 5: ["ZORIN", "zorin", "Zorin"]}
    assert actual == [
        (n, None, None, expected_entities.get(n, [])) for n in (*texts, 6)
    ]
