"""Tests that decontamination detects exact and edited benchmark items without false positives."""

import random

import pytest

from rxtract.llm import jobs
from rxtract.llm.cgk import substring_edit_distance
from rxtract.llm.decontamination import find_benchmark_matches, drop_contaminated
from rxtract.sources.local import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_column,
    with_conflicting_columns,
)
from tests.support import read_input_rows


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits):
    chars = list(text)
    for index in rng.sample(
        [i for i, char in enumerate(text) if char != " "], num_edits
    ):
        chars[index] = rng.choice(["x", chars[index] + "q", ""])
    return " ".join("".join(chars).split())


@pytest.mark.parametrize("seed", range(40))
def test_bit_parallel_edit_distance_matches_reference(seed):
    rng = random.Random(seed)
    pattern, text = (
        bytes(rng.choices(b"abc", k=rng.randrange(min_len, 90))) for min_len in (1, 0)
    )
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_recall_and_distances_against_brute_force(spark):
    rng = random.Random(1)
    items = [
        generate_text(rng, rng.randrange(18, 40)).replace(".", "") for _ in range(120)
    ]
    edit_rates = [0, 0.03, 0.06, 0.1, 0.1, 0.2] * 20
    leaks = [
        apply_random_edits(rng, item, int(rate * len(item)))
        for item, rate in zip(items, edit_rates)
    ]
    texts = [
        f"{generate_text(rng, 30)} 000000 {leak} 000000 {generate_text(rng, 30)}"
        for leak in leaks
    ]
    matches_col = find_benchmark_matches(
        "text", benchmark(spark, enumerate(items)), block_bytes=9_000
    )
    actual = collect_column(documents(spark, enumerate(texts)), matches_col)

    distances = [
        reference_edit_distance(item, f"0 {leak} 0") for item, leak in zip(items, leaks)
    ]
    expected = {(i, i, d) for i, d in enumerate(distances) if d <= len(items[i]) // 10}
    actual = {
        (i, m["item_id"], m["distance"])
        for i, doc_matches in enumerate(actual)
        for m in doc_matches
    }
    assert actual <= expected and len(actual) >= 0.95 * len(expected)
    assert all(distance for _, _, distance in expected - actual)


def test_handles_edge_case_items_and_documents(spark):
    rng = random.Random(2)
    item = generate_text(rng, 20)
    long_item = generate_text(rng, 900)
    cjk_item = "日本語の問題文がここに入ります"
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, cjk_item),
        (3, long_item),
        (4, None),
        (5, "ba"),
    ]
    leaks = [
        f"{generate_text(rng, 50_000)} {item.upper().replace(' ', ' ** ')}",
        f"前置き{cjk_item}後書き",
        "changed start " + long_item[40:],
    ]
    clean = [*EDGE_CASE_TEXTS, item[:50], item[50:], "ba"]
    docs = documents(spark, enumerate(leaks + clean))
    benchmark_df = benchmark(spark, items)
    matched_ids = collect_column(
        docs, find_benchmark_matches("text", benchmark_df)["item_id"]
    )
    assert matched_ids == [[1, 2], [None], [3], *[[]] * len(clean)]
    assert (
        drop_contaminated(docs, benchmark_df).collect() == docs.collect()[len(leaks) :]
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == docs.count()


def test_passage_matching_detects_excerpts_from_anywhere_in_long_item(spark):
    rng = random.Random(3)
    long_item = generate_text(rng, 203)
    short_item = generate_text(rng, 12)
    words = long_item.split()
    excerpts = [
        " ".join(words[start : start + 30])
        for start in [*range(0, 170, 7), len(words) - 30]
    ]
    leaks = [*excerpts, apply_random_edits(rng, excerpts[5], 3), long_item]
    clean = [*EDGE_CASE_TEXTS, " ".join(words[40:50])]
    texts = [
        f"{generate_text(rng, 9)} {leak} {generate_text(rng, 9)}"
        for leak in [*leaks, short_item]
    ] + clean
    docs = documents(spark, enumerate(texts))
    benchmark_df = benchmark(
        spark, [(1, long_item), (2, short_item), (3, None), (4, "")]
    )

    matched_ids = collect_column(
        docs, find_benchmark_matches("text", benchmark_df, passage_words=20)["item_id"]
    )
    assert matched_ids == [*[[1]] * len(leaks), [2], *[[]] * len(clean)]
    assert drop_contaminated(docs, benchmark_df, passage_words=20).count() == len(clean)
    assert drop_contaminated(docs, benchmark_df).count() == len(texts) - 2


def test_deduplicates_matches_by_item_id_keeping_min_distance(spark):
    item = generate_text(random.Random(4), 30)
    benchmark_df = benchmark(
        spark, [(i, text) for i in (None, 1) for text in (item, f"{item} xy")]
    )
    (matches,) = collect_column(
        documents(spark, [(0, item)]), find_benchmark_matches("text", benchmark_df)
    )
    assert matches == [{"item_id": None, "distance": 0}, {"item_id": 1, "distance": 0}]


def test_contamination_job_finds_all_verbatim_items(spark, sample_data):
    items = read_input_rows(sample_data, "benchmark")
    result = {
        row.doc_id: row
        for row in jobs.benchmark_contamination(spark, sample_data).collect()
    }
    verbatim_doc_count = 0
    for doc in read_input_rows(sample_data, "documents"):
        verbatim_ids = {
            item["item_id"] for item in items if item["text"] in doc["text"]
        }
        assert verbatim_ids <= set(result[doc["doc_id"]].item_ids)
        verbatim_doc_count += bool(verbatim_ids)
    assert (
        0
        < verbatim_doc_count
        <= sum(row.contaminated for row in result.values())
        <= 1.2 * verbatim_doc_count
    )
