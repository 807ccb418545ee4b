"""Boundary tests that check jobs against hand-computed results. All data is synthetic."""

from datetime import timedelta

import pytest

from rxtract.plans import agreement, experiments, registry, serving
from tests.awkward import START_TIME
from tests.support import write_tables


def at(**offset):
    return START_TIME + timedelta(**offset)


def make_call(
    reply_id, endpoint, reply=None, time=START_TIME, latency=0, tokens=(10, 2)
):
    return (reply_id, 1, endpoint, "standard", time, time, 200, latency, *tokens, reply)


@pytest.fixture
def four_opinions(tmp_path):
    """Write four models' replies: all predict a, three b (unlabelled) and z (absent), and two c."""
    replies = {
        "p": "[a, b, z, c, c]",
        "q": "[A, b, z, c]",
        "r": "[a, B, z]",
        "s": "[a]",
    }
    return write_tables(
        tmp_path,
        annotated_sentences=[(1, "test", "a b c", [{"text": "a"}, {"text": "c"}])],
        serving_endpoints=[(name, "baseline", "m", 1, 1, True) for name in replies],
        model_replies=[
            *[
                make_call(reply_id, *pair)
                for reply_id, pair in enumerate(replies.items())
            ]
            * 2,
            make_call(9, "s", "[a]", at(seconds=1), tokens=(None, 5)),
        ],
    )


def test_ensemble_vote_requires_strict_majority(spark, four_opinions):
    assert agreement.ensemble_vote(spark, four_opinions).collect() == [
        (1, 4, ["a", "b", "z"], 1 / 3, 1 / 2)
    ]


def test_annotation_gap_requires_majority_vote_and_presence_in_sentence(
    spark, four_opinions
):
    assert agreement.suspected_annotation_gaps(spark, four_opinions).collect() == [
        (1, "b", 3, 4)
    ]


def test_token_cost_counts_only_latest_reply(spark, four_opinions):
    assert sorted(serving.endpoint_token_cost(spark, four_opinions).collect()) == [
        ("p", 1, 2, 12, 6),
        ("q", 1, 2, 12, 6),
        ("r", 1, 1, 12, 12),
        ("s", 1, 1, 5, 5),
    ]


def test_groups_spellings_by_normalized_model_name(spark, tmp_path):
    spellings = ["Tiny-1", "tiny.1", "tiny.1", "other"]
    runs = [
        (n, "e", "r", name, "lab", START_TIME, "active")
        for n, name in enumerate(spellings)
    ]
    data_dir = write_tables(tmp_path, experiment_runs=runs)
    assert sorted(registry.model_name_spellings(spark, data_dir).collect()) == [
        ("lab.drug_extraction_ft_other", 1, 1, "other"),
        ("lab.drug_extraction_ft_tiny_1", 3, 2, "tiny.1"),
    ]


def test_idle_gap_of_exactly_thirty_minutes_continues_active_period(spark, tmp_path):
    calls = [
        make_call(1, "p", latency=60_000),
        make_call(2, "p", time=at(minutes=31)),
        make_call(3, "p", time=at(minutes=61, microseconds=1)),
    ]
    periods_df = serving.endpoint_active_periods(
        spark, write_tables(tmp_path, model_replies=calls)
    )
    assert [row[3:] for row in sorted(periods_df.collect())] == [
        (2, None),
        (1, 1_800.000001),
    ]


def test_duration_equal_to_wait_limit_is_not_flagged(spark, tmp_path):
    end_times = [at(seconds=3_000), at(seconds=3_000, microseconds=1)]
    events = [
        (10 + run_id, run_id, end, end, "COMPLETED", None)
        for run_id, end in enumerate(end_times)
    ]
    events += [
        (run_id, run_id, START_TIME, START_TIME, "CREATED", None) for run_id in range(2)
    ]
    durations_df = experiments.run_durations(
        spark, write_tables(tmp_path, run_events=events)
    )
    assert [row.over_wait_limit for row in sorted(durations_df.collect())] == [
        False,
        True,
    ]


def test_versions_are_compared_numerically(spark, tmp_path):
    versions = [("m", label, None, START_TIME) for label in ("9", "10", "007", "v30")]
    latest_df = registry.latest_model_version(
        spark, write_tables(tmp_path, model_versions=versions)
    )
    assert latest_df.collect() == [("m", 10, 3, 1)]
