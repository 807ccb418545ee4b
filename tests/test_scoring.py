"""Tests for the scoring rules against hand-computed expected values."""

from rxtract.functions.metrics import format_score
from rxtract.operators.scoring import with_scores
from rxtract.sources.local import create_local_df

# prediction, ground truth, (tp, fp, fn, precision, recall)
SCORING_CASES = [
    (["Alpha", "beta"], ["alpha", "Beta", "beta"], (2, 0, 0, 1, 1)),
    (["alpha", "x", "y", "z"], ["alpha", "beta"], (1, 3, 1, 0.25, 0.5)),
    ([], ["alpha", "beta"], (0, 0, 2, 0, 0)),
    (None, ["alpha"], (0, 0, 1, 0, 0)),
    ([], None, (0, 0, 0, 0, 0)),
    (["alpha", ""], ["alpha"], (1, 1, 0, 0.5, 1)),
    (['"alpha"', "alpha "], ["alpha"], (0, 2, 1, 0, 0)),
    ([None, "NONE"], ["none"], (1, 0, 0, 1, 1)),
    (["Β-ÑOL"], ["β-ñol"], (1, 0, 0, 1, 1)),
]


def compute_scores(spark, prediction_col, truth_col):
    cases = [(case_id, *case[:2]) for case_id, case in enumerate(SCORING_CASES)]
    cases_df = create_local_df(
        spark, cases, "number int, first array<string>, second array<string>"
    )
    scored_df = with_scores(cases_df, prediction_col, truth_col).orderBy("number")
    return scored_df.select("tp", "fp", "fn", "row_precision", "row_recall").collect()


def test_scores_match_expected_values(spark):
    assert compute_scores(spark, "first", "second") == [
        case[2] for case in SCORING_CASES
    ]


def test_swapping_prediction_and_truth_swaps_scores(spark):
    swapped = [
        (tp, fn, fp, recall, precision)
        for *_, (tp, fp, fn, precision, recall) in SCORING_CASES
    ]
    assert compute_scores(spark, "second", "first") == swapped


def test_format_score_matches_python_rounding(spark):
    values = [(thousandths / 1000,) for thousandths in range(-20, 1_020)] + [
        (1234.565,)
    ]
    labels_df = create_local_df(spark, values, "value double").select(
        "value", format_score("value")
    )
    assert all(label == f"{value:.2f}" for value, label in labels_df.collect())
