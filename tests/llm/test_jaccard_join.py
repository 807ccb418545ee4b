"""Tests that the prefix-tree Jaccard join matches a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from rxtract.llm import jobs, prefix_tree, sql
from rxtract.llm.jaccard_join import drop_near_duplicates, jaccard_join
from rxtract.llm.prefix_tree import PrefixTree, Sets
from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, documents, generate_text
from tests.support import assert_same_rows


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_jaccard_join(rows, size=5, percent=75):
    shingle_sets = [shingles(text, size) for _, text in rows]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if a and j != i and 100 * len(a & b) >= percent * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    result = []
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while frontier := set().union(*(neighbors[j] for j in component)) - component:
            component |= frontier
        component_id = min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        )
        result.append((doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])))
    return Counter(result)


def run_jaccard_join(docs_df, *args, **options):
    result_df = jaccard_join(docs_df, *args, **options)
    return Counter(
        result_df.select("doc_id", "n_shingles", "component_id", "n_links").collect()
    )


def generate_edge_case_rows():
    rng = random.Random(1)
    base_words = generate_text(rng, 120).split()
    sliding_words = generate_text(rng, 400).split()
    boilerplate = generate_text(rng, 30)

    def make_near_duplicate():
        words = list(base_words)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(
                ["one", "two", generate_text(rng, 1)]
            )
        return " ".join(words)

    texts = [
        *[make_near_duplicate() for _ in range(70)],
        *[" ".join(sliding_words[start : start + 100]) for start in range(0, 300, 11)],
        *[f"{boilerplate} {generate_text(rng, rng.randrange(12))}" for _ in range(50)],
        *[generate_text(rng, rng.randrange(1, 40)) for _ in range(30)],
        *["Two words", "two\nWORDS ", "É", "é", generate_text(rng, 30_000)],
        *EDGE_CASE_TEXTS * 2,
    ]
    texts.append(texts[-len(EDGE_CASE_TEXTS) * 2 - 1] + " end")
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    return [
        *rows,
        *rows[:9],
        (3, make_near_duplicate()),
        (None, make_near_duplicate()),
        (None, "no id"),
        (None, "no id"),
    ]


@pytest.mark.parametrize(
    ("size", "percent", "options"),
    [(5, 75, {}), (2, 60, {"block_nodes": 8, "chunk_bytes": 3_000})],
)
def test_components_and_link_counts_match_brute_force(spark, size, percent, options):
    rows = generate_edge_case_rows()
    actual = run_jaccard_join(documents(spark, rows), size, percent, **options)
    assert actual == brute_force_jaccard_join(rows, size, percent)


def test_components_are_complete_when_connected_block_pairs_are_skipped(spark):
    rows = generate_edge_case_rows()
    result_df = jaccard_join(documents(spark, rows), count_links=False, block_nodes=4)
    expected = Counter(row[:3] for row in brute_force_jaccard_join(rows).elements())
    assert (
        Counter(result_df.select("doc_id", "n_shingles", "component_id").collect())
        == expected
    )


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    rows = [
        (4, "a b c d e f g h"),
        (2, "a b c d e f g"),
        (5, "p q r s t u v"),
        (6, "p q r s t u"),
        (6, "p q r s t u"),
        (6, "another text under one id"),
        (None, "A B C D E F G"),
        (7, None),
        (8, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [*rows[1:4], rows[5], *rows[7:]]
    )


def test_near_duplicate_groups_matches_reference_sql(spark, sample_data):
    expected = run_corpus_sql(sql.NEAR_DUPLICATE_GROUPS_SQL, sample_data)
    assert_same_rows(jobs.near_duplicate_groups(spark, sample_data), expected)
    assert any(expected["n_links"].to_pylist())


@pytest.mark.parametrize("seed", range(30))
def test_prefix_tree_similarity_matches_brute_force(monkeypatch, seed):
    monkeypatch.setattr(prefix_tree, "_MAX_MEMBERSHIP_BYTES", 100)
    rng = np.random.default_rng(seed)
    membership = rng.random((40, 9)) < rng.random(9)
    weights = rng.integers(1, 4, 9)
    sizes = membership @ weights + rng.integers(0, 3, 40)
    percent = int(rng.integers(30, 101))
    sets = Sets(np.nonzero(membership)[1], membership.sum(axis=1), sizes, weights)
    overlap = (membership * weights) @ membership.T
    expected = 100 * overlap >= percent * (sizes + sizes[:, None] - overlap)
    actual = PrefixTree(sets.take(np.arange(25))).similar(sets, percent)
    assert (actual == expected[:25]).all()
