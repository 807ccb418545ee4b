"""Evaluate the trained models on held-out examples."""

from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest

from rxtract.names import COMPARISON_EXPERIMENT
from rxtract.plans import training
from rxtract.plans.sql import expand_includes
from rxtract.tracking.tracker import EVALUATION_LOG_KEYS, Tracker
from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_normalized_set,
    assert_same_rows,
    read_input_rows,
    precision_and_recall,
    get_span_texts,
    run_duckdb_sql,
    write_tables,
)

CANDIDATES_SQL = """WITH
-- include: examples, cleaned
SELECT endpoint_name, example_id, entity, entity IN labels AS is_right
FROM (SELECT *, unnest(predicted_set) AS entity FROM predictions) JOIN examples USING (example_id)
WHERE split = 'test' AND model_kind = 'baseline'"""


def load_examples_by_id(data_dir, split):
    rows = read_input_rows(data_dir, "annotated_sentences")
    return {row["example_id"]: row for row in rows if row["split"] == split}


@pytest.fixture(params=["small_data", "sample_data"])
def natural_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def unlabelled_data(spark, tmp_path_factory):
    """Write the edge-case dataset with the test split's spans set to null."""
    tables = generate_edge_case_tables()
    tables["annotated_sentences"] = [
        (*row[:3], None) if row[1] == "test" else row
        for row in tables["annotated_sentences"]
    ]
    return write_tables(tmp_path_factory.mktemp("unlabelled"), **tables)


def test_tagger_is_accurate_and_generalizes_to_unseen_entities(
    spark, natural_data, workspace
):
    predictions_df = training.learned_entity_tagger(
        spark, natural_data, namespace=workspace.namespace
    )
    predictions = dict(predictions_df.collect())
    labels = {
        example_id: get_span_texts(row)
        for example_id, row in load_examples_by_id(natural_data, "test").items()
    }
    train_examples = load_examples_by_id(natural_data, "train").values()
    train_entities = to_normalized_set(
        text for example in train_examples for text in get_span_texts(example)
    )

    scores = [
        precision_and_recall(predictions[example_id], labels[example_id])
        for example_id in labels
    ]
    precision, recall = map(fmean, zip(*scores))
    assert precision >= 0.85 and recall >= 0.85
    assert (
        fmean(
            x in to_normalized_set(predictions[k])
            for k in labels
            for x in to_normalized_set(labels[k]) - train_entities
        )
        >= 0.8
    )
    logged_metrics = (
        Tracker(workspace).search(COMPARISON_EXPERIMENT, **EVALUATION_LOG_KEYS).first()
    )
    assert (
        logged_metrics.macro_precision,
        logged_metrics.macro_recall,
    ) == pytest.approx((precision, recall))


def test_tagger_returns_substrings_in_order_and_ignores_test_spans(
    spark, awkward_data, unlabelled_data
):
    predictions = dict(training.learned_entity_tagger(spark, awkward_data).collect())
    assert predictions == dict(
        training.learned_entity_tagger(spark, unlabelled_data).collect()
    )
    examples = load_examples_by_id(awkward_data, "test")
    assert predictions.keys() == examples.keys()
    for example_id, entities in predictions.items():
        remaining_text = examples[example_id]["sentence"] or ""
        for entity in entities:
            _, match, remaining_text = remaining_text.partition(entity)
            assert match


def test_filter_ranks_true_positives_above_false_positives(spark, natural_data):
    rows = training.learned_prediction_filter(spark, natural_data).collect()
    candidates = zip(
        *run_duckdb_sql(expand_includes(CANDIDATES_SQL), natural_data)
        .to_pydict()
        .values()
    )
    is_correct = {candidate[:3]: candidate[3] for candidate in candidates}
    assert sorted(row[:3] for row in rows) == sorted(is_correct)
    assert all(0 <= row.probability <= 1 for row in rows)
    assert all(row.accepted == (row.probability >= 0.5) for row in rows)

    positive_scores = [row.probability for row in rows if is_correct[row[:3]]]
    negative_scores = sorted(row.probability for row in rows if not is_correct[row[:3]])
    mean_negatives_below = fmean(
        (bisect_left(negative_scores, x) + bisect_right(negative_scores, x)) / 2
        for x in positive_scores
    )
    assert mean_negatives_below / len(negative_scores) >= 0.85


def test_filter_ignores_test_spans(spark, awkward_data, unlabelled_data):
    assert_same_rows(
        training.learned_prediction_filter(spark, awkward_data),
        training.learned_prediction_filter(spark, unlabelled_data),
    )


def test_models_return_no_rows_for_empty_input(spark, empty_data):
    assert training.learned_entity_tagger(spark, empty_data).isEmpty()
    assert training.learned_prediction_filter(spark, empty_data).isEmpty()
