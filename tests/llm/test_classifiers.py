"""Tests for the language, toxicity and quality classifiers, including held-out accuracy."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rxtract.llm import jobs, string_kernel
from rxtract.llm.language_id import build_document_profiles, fit_language_profiles
from rxtract.llm.quality_classifier import FtrlOptimizer, fit_quality_model
from rxtract.llm.support.labels import sample_labelled_documents
from rxtract.llm.toxicity import drop_toxic, fit_toxicity_model
from rxtract.sources.local import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    generate_text,
    collect_column,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import read_input_rows

EDGE_CASE_LABELS = [(None, 1), (0, None), (1, 7), (10**9, 1)]


def make_language_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_data):
    ground_truth = {
        row["doc_id"]: row["lang"] for row in read_input_rows(sample_data, "documents")
    }
    result = jobs.document_languages(spark, sample_data).collect()
    assert all(r.held_out == (zlib.crc32(b"%d" % r.doc_id) % 5 == 0) for r in result)
    assert (
        np.mean([r.lang_pred == ground_truth[r.doc_id] for r in result if r.held_out])
        >= 0.95
    )


def test_out_of_place_distance_matches_manual_calculation(spark):
    train_df = make_language_df(
        spark, [("xx", "aaab bc"), ("yy", "CCC bb d"), (None, "ddd")]
    )
    profiles = fit_language_profiles(
        train_df, max_n=1, language_ranks=3, document_ranks=3
    )
    # The ranking is b, a, z: b and a are each one rank off in xx, and z gets the max penalty of 3.
    predictions = profiles.identify_batch(pa.array(["bbb aa z", "ccb"])).to_pylist()
    assert predictions == [
        {"lang": "xx", "score": pytest.approx(4 / 9)},
        {"lang": "yy", "score": 1},
    ]


def test_ngrams_are_counted_within_words_across_full_text():
    text = generate_text(random.Random(1), 300)
    padded = [f" {word} " for word in text.replace(".", "").split()]
    ngrams = {
        w[i : i + n]
        for w in padded
        for n in (1, 2, 3, 4)
        for i in range(len(w) - n + 1)
    }
    assert len(build_document_profiles(pa.array([text]), 4, 10**6)[0]) == len(
        ngrams - {" "}
    )


def test_language_id_handles_edge_cases_and_ties(spark):
    rows = [("zz", "same"), ("aa", "same"), ("el", "οδος"), ("no", None), ("no", "12")]
    profiles = fit_language_profiles(make_language_df(spark, rows))
    texts = ["same", "12 " * 200_000 + "οδος", *EDGE_CASE_TEXTS]
    predictions = collect_column(
        documents(spark, enumerate(texts)), profiles.identify("text")
    )
    assert [row["lang"] for row in predictions[:7]] == [
        "aa",
        "el",
        "und",
        "und",
        "und",
        "aa",
        "und",
    ]
    assert all(0 <= row["score"] <= 1 for row in predictions)


@pytest.mark.parametrize(
    ("job", "kind", "folds", "held_out", "threshold"),
    [
        (jobs.toxicity_scores, "toxic", 3, 1, 0.7),
        (jobs.quality_scores, "quality", 5, 0, 0.3),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_data, tmp_path, job, kind, folds, held_out, threshold
):
    def is_held_out(doc_id):
        return zlib.crc32(b"%d" % doc_id) % folds == held_out

    ground_truth = {
        row["doc_id"]: row[kind] for row in read_input_rows(sample_data, "labels")
    }
    result = job(spark, sample_data).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in result)
    assert all(row.predicted == (row.score >= threshold) for row in result)
    eval_rows = [row for row in result if row.held_out and row.doc_id in ground_truth]
    confusion_matrix = Counter(
        (ground_truth[row.doc_id], row.predicted) for row in eval_rows
    )
    assert all(
        confusion_matrix[label, label] >= 4 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.96 * confusion_matrix.total()
    )

    flipped_labels = [
        (i, *[label ^ is_held_out(i)] * 2) for i, label in ground_truth.items()
    ]
    docs = read_input_rows(sample_data, "documents")
    text_only_docs = [(doc["doc_id"], doc["text"], None, None, None) for doc in docs]
    assert (
        job(
            spark,
            write_corpus(tmp_path, documents=text_only_docs, labels=flipped_labels),
        ).collect()
        == result
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark):
    rng = random.Random(2)
    insults = ["nitwit", "blockhead", "dimwit"]
    injected_words = insults * 15 + [""] * 155
    rows = [
        (i, f"{generate_text(rng, 8)} {word} {generate_text(rng, 4)}")
        for i, word in enumerate(injected_words)
    ]
    labels = make_labels_df(
        spark, [*[(i, int(i < 45)) for i in range(200)], *EDGE_CASE_LABELS, (200, 1)]
    )
    model = fit_toxicity_model(
        documents(spark, [*rows, *rows[:5], (200, None)]), labels
    )

    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "d i m w i t",
        "bloockhead",
        "blockxhead",
        "dim-wit",
    ]
    toxic = [
        f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)}"
        for word in obfuscated
    ]
    toxic.append(f"{generate_text(rng, 60_000)} nitwit")
    clean = [*EDGE_CASE_TEXTS, generate_text(rng, 60_000), "with it"]
    docs = documents(spark, enumerate(toxic + clean))
    assert drop_toxic(docs, model).collect() == docs.collect()[len(toxic) :]
    assert collect_column(docs, model.score("text"))[len(toxic) :][:3] == [0, 0, 0]


def test_string_kernel_counts_gapped_subsequences():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for mask in range(1, 1 << len(padded)):
            indices = [i for i in range(len(padded)) if mask >> i & 1]
            skipped = indices[-1] - indices[0] + 1 - len(indices)
            if (
                len(indices) in string_kernel.ORDERS
                and skipped <= string_kernel.MAX_SKIPPED
            ):
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**skipped
                )
        norm = sum(value**2 for value in weights.values()) ** 0.5
        return Counter({key: value / norm for key, value in weights.items()})

    words = ["banana", "bandana", "a", "naïve", "naive"]
    vectors = [extract_features(word) for word in words]
    expected = [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    matrix = string_kernel.compute_kernel_matrix(pa.array(words), pa.array(words))
    assert matrix == pytest.approx(np.array(expected))
    svm = string_kernel.KernelSvm(pa.array(words), np.arange(5.0), -1.0)
    assert svm.margins(pa.array(words)) == pytest.approx(
        matrix @ np.arange(5) - 1, abs=1e-5
    )


def test_quality_model_scores_junk_low_and_handles_edge_cases(spark):
    rng = random.Random(3)

    def make_text(is_good):
        return (
            generate_text(rng, 60)
            if is_good
            else generate_text(rng, 60).replace(" ", "$$ ")
        )

    labels = make_labels_df(
        spark, [*[(i, i % 2) for i in range(60)], *EDGE_CASE_LABELS]
    )
    model = fit_quality_model(
        documents(spark, [(i, make_text(i % 2)) for i in range(60)] * 2), labels
    )
    texts = [
        make_text(True),
        make_text(False),
        make_text(True) + make_text(False) * 2_000,
        *EDGE_CASE_TEXTS,
    ]
    good_score, junk_score, long_junk_score, *edge_scores = collect_column(
        documents(spark, enumerate(texts)), model.score("text")
    )
    assert good_score > 0.9 and junk_score < 0.1 and long_junk_score < 0.1
    assert edge_scores[0] == edge_scores[1] == edge_scores[2] and all(
        0 <= score <= 1 for score in edge_scores
    )


def test_ftrl_update_matches_manual_calculation():
    optimizer = FtrlOptimizer(3, alpha=1, beta=1, l1=0.1, l2=0.5)
    optimizer.update(np.array([0, 1]), np.array([1, 0.1]), 1)
    assert optimizer.weights() == pytest.approx([(0.5 - 0.1) / (1 + 0.5 + 0.5), 0, 0])


def test_sample_respects_row_and_size_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [(i, "x" * 9) for i in range(99)])
    labels = make_labels_df(spark, [(i, label) for i in range(99) for label in (0, 1)])
    assert sample_labelled_documents(docs, labels, 7, 10**6)[1].tolist() == [1] * 7
    assert len(sample_labelled_documents(docs.repartition(3), labels, 50, 45)[0]) == 4
