"""Check jobs with no SQL equivalent against Python references, exactly or within error bounds."""

import csv
import io
import math
import random
import re
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rxtract.plans import (
    agreement,
    baseline_results,
    comparison,
    errors,
    scoring,
    serving,
    training,
)
from rxtract.plans.sql import expand_includes
from tests.awkward import CSV_HEADER, START_TIME
from tests.support import (
    to_normalized_set,
    assert_same_rows,
    read_input_rows,
    precision_and_recall,
    collect_rows,
    get_span_texts,
    run_duckdb_sql,
    tokenize_sentence,
    write_tables,
)


def run_reference_query(data_dir, includes, query):
    return collect_rows(
        run_duckdb_sql(
            expand_includes(f"WITH\n-- include: {includes}\n{query}"), data_dir
        )
    )


def load_predictions_and_labels(data_dir):
    rows = read_input_rows(data_dir, "stored_baseline")
    return [
        (row["baseline_predictions_cleaned"], row["human_annotated_entities"])
        for row in rows
    ]


def is_within_edit_distance(left, right, max_edits):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right or not max_edits:
        return max(len(left), len(right)) <= max_edits
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)


def test_csv_import_matches_python_csv_reader(spark, any_data):
    def parse_list(field):
        match = field and re.fullmatch(r"\[([^\]]+)\]\n?", field)
        if not match:
            return [] if field else None
        items = re.split(r",\s*" if "," in field else r"\s+", match[1], flags=re.ASCII)
        return [item.replace("'", "") for item in items]

    def escape_unquoted_backslashes(text):
        return re.sub(
            r'"(?:[^"\\]|\\.)*"|\\', lambda m: "\\\\" if m[0] == "\\" else m[0], text
        )

    expected = []
    for export in read_input_rows(any_data, "baseline_exports"):
        buffer = io.StringIO(escape_unquoted_backslashes(export["file_text"] or ""))
        records = [r for r in csv.reader(buffer, delimiter="|", escapechar="\\") if r][
            1:
        ]
        for sentence, labels, predictions, *_ in (
            record + ["", ""] for record in records
        ):
            expected.append(
                {
                    "file_id": export["file_id"],
                    "sentence": sentence or None,
                    "human_annotated_entities": parse_list(labels),
                    "baseline_predictions_cleaned": parse_list(predictions),
                }
            )
    assert_same_rows(baseline_results.import_baseline_csv(spark, any_data), expected)


def test_csv_import_preserves_quoted_sentences_and_tolerates_malformed_files(
    spark, tmp_path
):
    rng = random.Random(4)

    def generate_text(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randrange(1, 9)))

    def format_record(sentence):
        escaped = re.sub(r'(["\\])', r"\\\1", sentence)
        return f'"{escaped}"|[a]|[b]'

    # Generate both the sentences and the malformed files from the CSV format's special characters.
    sentences = [generate_text('a |\n"\\#\t,') for _ in range(20_000)]
    exports = [(0, "sound", "\n".join([CSV_HEADER, *map(format_record, sentences)]))]
    exports += [
        (n, "garbled", f"{CSV_HEADER}\n" + generate_text('a|\n\r"\\\0') * 2)
        for n in range(1, 200)
    ]
    data_dir = write_tables(tmp_path, baseline_exports=exports)
    imported_rows = (
        baseline_results.import_baseline_csv(spark, data_dir)
        .filter("file_id = 0")
        .collect()
    )
    assert Counter(row.sentence for row in imported_rows) == Counter(sentences)


def test_false_positive_causes(spark, any_data):
    def classify_false_positive(stripped_entity, labels, sentence):
        if not stripped_entity:
            return "blank", None
        for cause, matches in (
            ("formatting", [label for label in labels if label == stripped_entity]),
            ("fragment", [label for label in labels if stripped_entity in label]),
            (
                "misspelling",
                [
                    label
                    for label in labels
                    if is_within_edit_distance(label, stripped_entity, 2)
                ],
            ),
        ):
            if matches:
                return cause, min(matches)
        return (
            "copied" if stripped_entity in (sentence or "").lower() else "invented"
        ), None

    expected = []
    for row in read_input_rows(any_data, "stored_baseline"):
        labels = to_normalized_set(row["human_annotated_entities"])
        for entity in to_normalized_set(row["baseline_predictions_cleaned"]) - labels:
            cause, true_entity = classify_false_positive(
                entity.strip(" '\""), labels, row["sentence"]
            )
            classification = {
                "entity": entity,
                "cause": cause,
                "true_entity": true_entity,
            }
            expected.append({"result_id": row["result_id"], **classification})
    assert_same_rows(errors.false_positive_causes(spark, any_data), expected)


def brute_force_spelling_groups(data_dir):
    predicted_counts = Counter(
        entity
        for items, _ in load_predictions_and_labels(data_dir)
        for entity in to_normalized_set(items)
    )
    label_counts = Counter(
        entity
        for _, items in load_predictions_and_labels(data_dir)
        for entity in to_normalized_set(items)
    )
    groups = {
        entity: {entity}
        for entity in predicted_counts | label_counts
        if len(entity) >= 6
    }
    for left, right in combinations(groups, 2):
        if abs(len(left) - len(right)) <= 1 and is_within_edit_distance(left, right, 1):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        {
            "entity": entity,
            "truth_count": label_counts[entity],
            "predicted_count": predicted_counts[entity],
            "group_size": len(group),
            "canonical_entity": min(
                group, key=lambda x: (-label_counts[x], -predicted_counts[x], x)
            ),
        }
        for entity, group in groups.items()
    ]


def test_spelling_groups(spark, any_data):
    result_df = errors.spelling_variant_groups(spark, any_data)
    assert_same_rows(result_df, brute_force_spelling_groups(any_data))


def test_spelling_groups_merge_long_chains_but_not_transpositions(
    spark, tmp_path, many_partitions
):
    entities = ["a" * length for length in range(4, 150)] + [
        "abcdefg",
        "abdcefg",
        "xabcdef",
    ]
    baseline_rows = [(i, None, None, [], [entity]) for i, entity in enumerate(entities)]
    data_dir = write_tables(tmp_path, stored_baseline=baseline_rows)
    result_df = errors.spelling_variant_groups(spark, data_dir)
    assert_same_rows(result_df, brute_force_spelling_groups(data_dir))


def test_consensus_reliability(spark, any_data):
    predictions_by_example = defaultdict(dict)
    for row in run_reference_query(any_data, "cleaned", "FROM predictions"):
        predictions_by_example[row["example_id"]][row["endpoint_name"]] = set(
            row["predicted_set"]
        )
    examples = [
        predictions
        for predictions in predictions_by_example.values()
        if len(predictions) >= 2
    ]
    example_counts = Counter(
        endpoint for predictions in examples for endpoint in predictions
    )
    weights = dict.fromkeys(example_counts, 1.0)
    for _ in range(10):
        soft_true_positives, soft_label_counts, item_counts = (
            Counter(),
            Counter(),
            Counter(),
        )
        for predictions in examples:
            total_weight = sum(weights[endpoint] for endpoint in predictions)
            consensus = {
                item: total_weight
                and sum(weights[e] for e in predictions if item in predictions[e])
                / total_weight
                for item in set().union(*predictions.values())
            }
            for endpoint, items in predictions.items():
                soft_true_positives[endpoint] += sum(consensus[item] for item in items)
                soft_label_counts[endpoint] += sum(consensus.values())
                item_counts[endpoint] += len(items)
        weights = {
            e: 2 * soft_true_positives[e] / (item_counts[e] + soft_label_counts[e] or 1)
            for e in weights
        }
    expected = [
        {
            "endpoint_name": e,
            "example_count": example_counts[e],
            "item_count": item_counts[e],
            "reliability": w,
        }
        for e, w in weights.items()
    ]
    assert_same_rows(agreement.consensus_reliability(spark, any_data), expected)


def test_tagger_losses(spark, any_data):
    samples_by_split = defaultdict(list)
    for example in read_input_rows(any_data, "annotated_sentences"):
        tokens = tokenize_sentence(example["sentence"])
        labels = {text.lower() for text in get_span_texts(example) if text is not None}
        for prev_token, token in zip(["", *tokens], tokens):
            samples_by_split[example["split"]].append(
                (("a", token[-4:]), ("b", prev_token), token in labels)
            )
    weights = defaultdict(float)

    def predict_proba(a, b):
        return 1 / (1 + math.exp(-weights[a] - weights[b]))

    def compute_log_loss(split):
        likelihoods = [
            predict_proba(a, b) if y else 1 - predict_proba(a, b)
            for a, b, y in samples_by_split[split]
        ]
        return -statistics.fmean(map(math.log, likelihoods)) if likelihoods else None

    expected = []
    for epoch in range(1, 21):
        residuals = defaultdict(list)
        for a, b, label in samples_by_split["train"]:
            for feature in (a, b):
                residuals[feature].append(label - predict_proba(a, b))
        for feature, values in residuals.items():
            weights[feature] += 2 * statistics.fmean(values)
        expected.append(
            {
                "epoch": epoch,
                "train_loss": compute_log_loss("train"),
                "eval_loss": compute_log_loss("test"),
            }
        )
    assert_same_rows(training.train_tagger_epochs(spark, any_data), expected)


def test_approx_distinct_counts_are_within_five_percent(spark, any_data):
    distinct_items = defaultdict(set)
    for row in run_reference_query(
        any_data, "cleaned", "FROM cleaned WHERE status_code = 200"
    ):
        items = {item.lower() for item in row["items"] or [] if item is not None}
        distinct_items["endpoint", row["endpoint_name"]] |= items
        distinct_items["kind", row["model_kind"]] |= items
    estimates = {
        row[:2]: row[2]
        for row in errors.approx_distinct_items(spark, any_data).collect()
    }
    assert estimates == {
        key: pytest.approx(len(distinct_items[key]), rel=0.05, abs=2)
        for key in distinct_items
    }


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, any_data):
    latencies = defaultdict(list)
    latency_query = (
        "FROM calls WHERE status_code = 200 AND latency_ms >= 0 ORDER BY latency_ms"
    )
    for row in run_reference_query(any_data, "calls", latency_query):
        latencies[row["endpoint_name"], row["requested_at"].date()].append(
            row["latency_ms"]
        )
    rows = serving.approx_latency_quantiles(spark, any_data).collect()
    assert {row[:2]: row.timed_count for row in rows} == {
        k: len(v) for k, v in latencies.items()
    }
    for row in rows:
        values = latencies[row[:2]]
        for estimate, per_mille in zip(row[3:], (500, 900, 990), strict=True):
            low, high = (
                math.ceil(len(values) * (per_mille + d) / 1000) - 1 for d in (-5, 5)
            )
            assert values[low] <= estimate <= values[high]


def check_frequent_wrong_names(spark, data_dir):
    replies_query = """
        SELECT predicted_set, true_set FROM cleaned JOIN examples USING (example_id)
        WHERE status_code = 200 AND model_kind = 'baseline'"""
    counts = Counter()
    for row in run_reference_query(data_dir, "examples, cleaned", replies_query):
        counts.update(set(row["predicted_set"]) - set(row["true_set"]))
    total = counts.total()
    rows = errors.approx_frequent_false_positives(spark, data_dir).collect()
    assert {row.entity for row in rows} >= {
        entity for entity in counts if counts[entity] >= total / 500
    }
    for entity, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[entity] >= total / 1000 >= abs(estimate - counts[entity])


def test_frequent_false_positives(spark, any_data):
    check_frequent_wrong_names(spark, any_data)


def test_frequent_false_positives_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    def make_reply_row(reply_id):
        entities = [f"rare{reply_id}_{index}" for index in range(40)]
        entities += [f"every{step}" for step in range(1, 40) if reply_id % step == 0]
        return (
            reply_id,
            1,
            "e",
            None,
            START_TIME,
            START_TIME,
            200,
            1,
            1,
            1,
            f"[{', '.join(entities)}]",
        )

    data_dir = write_tables(
        tmp_path,
        model_replies=map(make_reply_row, range(3_000)),
        annotated_sentences=[(1, "test", "", [])],
        serving_endpoints=[("e", "baseline", "m", 1, 1, True)],
    )
    check_frequent_wrong_names(spark, data_dir)


def test_sampled_evaluation_is_exact_when_all_rows_are_sampled(spark, any_data):
    count, precision, recall = scoring.macro_metrics(spark, any_data).first()
    estimate = scoring.sampled_evaluation(spark, any_data).first()
    assert tuple(estimate) == pytest.approx((count, count, precision, recall))


def test_sampled_evaluation_is_within_tolerance_and_order_independent(spark, tmp_path):
    baseline_rows = [
        (n, None, None, ["a", "b"], ["a"] if n < 3_000 else ["x"]) for n in range(9_000)
    ]
    forward_dir = write_tables(tmp_path / "forwards", stored_baseline=baseline_rows)
    reversed_dir = write_tables(
        tmp_path / "backwards", stored_baseline=baseline_rows[::-1]
    )
    estimate = scoring.sampled_evaluation(spark, forward_dir).first()
    assert estimate == scoring.sampled_evaluation(spark, reversed_dir).first()
    scores = [
        precision_and_recall(*pair) for pair in load_predictions_and_labels(forward_dir)
    ]
    means = map(statistics.fmean, zip(*scores))
    assert tuple(estimate) == pytest.approx((9_000, 2_000, *means), abs=0.05)


def test_bootstrap_intervals_match_normal_approximation(spark, any_data):
    paired_query = """
        SELECT t.row_precision - b.row_precision AS "precision",
            t.row_recall - b.row_recall AS recall
        FROM scored b JOIN scored t USING (example_id)
        WHERE b.endpoint_name = 'baseline_small' AND t.endpoint_name = 'tuned_small'"""
    pairs = run_reference_query(any_data, "scored_predictions", paired_query)
    rows = sorted(comparison.bootstrap_gain_interval(spark, any_data).collect())
    assert [row[:2] for row in rows] == [
        ("precision", len(pairs)),
        ("recall", len(pairs)),
    ]
    for metric, _, *interval in rows:
        gains = [pair[metric] for pair in pairs]
        if not gains:
            assert interval == [None, None, None]
            continue
        mean = statistics.fmean(gains)
        std_error = statistics.pstdev(gains) / math.sqrt(len(gains))
        assert interval[0] == pytest.approx(mean, abs=1e-9)
        normal_interval = [mean - 1.96 * std_error, mean + 1.96 * std_error]
        assert interval[1:] == pytest.approx(normal_interval, abs=0.5 * std_error)


def test_bootstrap_intervals_are_independent_of_partitioning(
    spark, small_data, configure
):
    expected = sorted(comparison.bootstrap_gain_interval(spark, small_data).collect())
    configure({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False})
    assert (
        sorted(comparison.bootstrap_gain_interval(spark, small_data).collect())
        == expected
    )
