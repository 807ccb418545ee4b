"""Tests that suffix-array deduplication matches a brute-force sliding-window reference."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from rxtract.llm import jobs
from rxtract.llm.bwt import StringCollection, build_suffix_array
from rxtract.llm.suffix_dedup import remove_duplicate_substrings, deduplicate_text
from rxtract.llm.support.arrays import lengths_to_offsets
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_input_rows


def brute_force_dedup(rows, width):
    """Return the retained bytes and removed spans by doc ID. Distinct texts need distinct IDs."""
    seen, result = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(window)
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = retained, tuple(
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        )
    return result


def generate_edge_case_rows():
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 20)[:70]
    long_text = generate_text(rng, 20_000)
    texts = [
        *[
            generate_text(rng, 9)
            + passage[rng.randrange(200) :]
            + generate_text(rng, 9)
            for _ in range(40)
        ],
        *[
            generate_text(rng, 15, ["a", "b"])
            + line
            + generate_text(rng, 15, ["a", "b"])
            for _ in range(60)
        ],
        *[
            "".join(rng.choices(["ab", "é", "abab"], [9, 1, 30], k=90))
            for _ in range(12)
        ],
        *[
            long_text,
            long_text[50_000:50_099],
            long_text[60_000:60_100],
            long_text[65_400:65_700] + long_text[:150],
        ],
        *[
            passage[:60],
            passage[60:120],
            "漢" * 80,
            "ha " * 70 + "ho " * 70 + "ha " * 40,
        ],
        *[passage[:130]] * 150,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    rows += [*rows[:30], (None, passage)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    ("width", "options"),
    [(100, {}), (100, {"collection_pieces": 12, "chunk_bytes": 2_000}), (11, {})],
)
def test_substring_removal_matches_brute_force(spark, width, options):
    rows = generate_edge_case_rows()
    result = remove_duplicate_substrings(
        documents(spark, rows), width, **options
    ).collect()
    actual = [
        (r.document.doc_id, (bytes(r.kept), tuple(map(tuple, r.removed))))
        for r in result
    ]
    expected = brute_force_dedup(rows, width)
    assert Counter(actual) == Counter((doc_id, expected[doc_id]) for doc_id, _ in rows)


def test_preserves_valid_utf8_and_drops_fully_duplicated_rows(spark):
    passage = generate_text(random.Random(3), 40)
    # In UTF-8, the letters after the passage share their first byte, and those before it their last.
    rows = [
        (1, f"é{passage}é"),
        (2, f"new ĩ{passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    duplicate_id_rows = [
        (6, f"{'=' * 9}{passage.upper()}"),
        (6, f"{'-' * 9}{passage.upper()}"),
    ]
    docs_df = documents(spark, rows + duplicate_id_rows)
    result_df = deduplicate_text(docs_df)
    assert result_df.columns == docs_df.columns
    *unique_id_rows, first_duplicate, second_duplicate = sorted(
        row[:2] for row in result_df.collect()
    )
    assert unique_id_rows == [rows[0], (2, "new  end"), (4, None), (5, "")]
    assert sorted([len(first_duplicate[1]), len(second_duplicate[1])]) == [
        9,
        9 + len(passage),
    ]


def test_repeated_passages_hashes_retained_bytes(spark, small_data):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(small_data, "documents")
    ]
    expected = []
    for doc_id, (retained, spans) in brute_force_dedup(rows, 100).items():
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained).hexdigest()
        expected.append(
            (doc_id, len(retained) + n_removed, n_removed, len(spans), digest)
        )
    assert sorted(jobs.repeated_passages(spark, small_data).collect()) == expected


@pytest.mark.parametrize("letters", [1, 2, 5, 256])
def test_column_wise_construction_sorts_all_suffixes(letters, tmp_path):
    rng = random.Random(letters)
    strings = [
        bytes(rng.choices(range(letters), k=rng.randrange(1, 25))) for _ in range(40)
    ]
    strings += [bytes(range(letters)) * 2, bytes(300), bytes(300), b"far to the left"]
    start_columns = np.array([*(rng.randrange(-4, 1) for _ in range(40)), 0, 0, 0, -40])
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets([*map(len, strings)])
    scratch_dir = tmp_path / "it's here"
    location = f"file:{scratch_dir}" if letters % 2 else str(scratch_dir)

    seen = set()
    for column, string_ids, lcp in build_suffix_array(
        StringCollection(data, offsets, start_columns), location
    ):
        suffixes = [strings[i][column - start_columns[i] :] for i in string_ids]
        assert suffixes == sorted(suffixes)
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in pairwise([b"", *suffixes])
        ]
        assert lcp.tolist() == expected_lcp
        seen |= {offsets[i] + column - start_columns[i] for i in string_ids}
    assert seen == set(range(len(data))) and not list(scratch_dir.iterdir())
