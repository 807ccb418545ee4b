"""Tests for the corpus pipeline on injected bad data, and for jobs on empty or all-null tables."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from rxtract.llm import jobs
from rxtract.llm.bpe import BytePairCodec
from rxtract.llm.corpus import Corpus
from rxtract.llm.support.parcels import HashShuffle, RecordLayout
from rxtract.llm.support.words import WordCache
from rxtract.plans import discover_jobs
from rxtract.session import map_concurrently
from rxtract.sources.storage import materialize
from tests.llm.support import generate_text, with_conflicting_columns, write_corpus

JOBS = list(discover_jobs(jobs).values())


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 16)
    passage = generate_text(rng, 60)
    texts = {doc_id: generate_text(rng, 80) for doc_id in range(60)}
    texts |= {
        doc_id: f"{generate_text(rng, 20)} nitwit {generate_text(rng, 20)}"
        for doc_id in range(60, 80)
    }
    texts |= {
        100: texts[0],
        101: texts[1] + " more",
        102: f"{generate_text(rng, 80)}\n{passage}",
        103: f"{passage}\n{(unique_text := generate_text(rng, 80))}",
        104: f"{generate_text(rng, 40)} {benchmark_text}",
        105: None,
        106: "",
    }
    rows = [
        (doc_id, text, "xx", None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id >= 60)) for doc_id in range(10, 75)]
    data_dir = write_corpus(
        tmp_path,
        documents=rows + rows[:3],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs_df, dropped_ids = (
        with_conflicting_columns(Corpus(spark, data_dir).documents),
        [],
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {r.doc_id for r in docs_df.collect()}
            - {r.doc_id for r in filtered_df.collect()}
        )
        docs_df = filtered_df
    assert dropped_ids == [set(range(60, 80)), {100, 101}, set(), {104}]
    texts[103] = f"\n{unique_text}"
    for row in docs_df.collect():
        assert (row.text, row.n_chars or 0) == (texts[row.doc_id], len(row.text or ""))

    remaining_ids = sorted(set(texts).difference(*dropped_ids))
    token_ids = (
        BytePairCodec()
        .encode_batch(pa.array([texts[n] for n in remaining_ids]))
        .to_pylist()
    )
    encoded = tokenize(spark, docs_df, data_dir).collect()
    assert sorted(row[:2] for row in encoded) == list(zip(remaining_ids, token_ids))


@pytest.mark.parametrize("rows", [0, 2])
def test_jobs_handle_empty_tables_and_all_null_rows(spark, tmp_path, rows):
    column_counts = {"documents": 5, "labels": 3, "benchmark": 2, "pages": 3}
    data_dir = write_corpus(
        tmp_path, **{name: [[None] * n] * rows for name, n in column_counts.items()}
    )
    results = map_concurrently(spark, lambda job: job(spark, data_dir).collect(), JOBS)
    assert [len(result) for result in results] == [rows] * 10
    assert corpus_pipeline.run(spark, data_dir).collect() == [(None, [], 0, "")] * bool(
        rows
    )


@pytest.mark.parametrize("max_fan_out", [100, 4])
def test_hash_shuffle_colocates_equal_keys_in_one_or_two_stages(spark, max_fan_out):
    layout = RecordLayout(key=np.uint64, value=np.int16)
    shuffle = HashShuffle(layout, "key", 14, max_fan_out)

    def emit_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield from shuffle.send({"key": ids % 50, "value": ids}).to_batches()
            yield from layout.enclose([-1], [b"note"]).to_batches()

    def summarize_bucket(shuffle_blocks):
        records = layout.unpack(shuffle_blocks)
        sums = np.bincount(records["key"].astype(int), records["value"]).astype(int)
        return pa.table(
            {"sums": [sums[sums > 0]], "notes": [len(layout.forward(shuffle_blocks))]}
        )

    shuffle_blocks_df = spark.range(0, 500, 1, 3).mapInArrow(
        emit_records, layout.schema
    )
    buckets = shuffle.receive(
        shuffle_blocks_df, summarize_bucket, "sums array<bigint>, notes bigint"
    ).collect()
    assert sorted(s for row in buckets for s in row.sums) == [
        2_250 + 10 * k for k in range(50)
    ]
    assert sum(row.notes for row in buckets) == 3 and len(buckets) > 14


def test_word_cache_returns_correct_values_at_capacity():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()], pa.int64())

    cache = WordCache(compute_lengths, capacity=2)
    for _ in range(2):
        assert cache(pa.array(["a", "bb", "a", "ccc"])).to_pylist() == [1, 2, 1, 3]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]
