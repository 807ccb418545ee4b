"""Interpretable quality rules: a decision list learned from labelled document statistics.

Rules are learned one at a time by sequential covering, as in RIPPER (Cohen, 1995). Each rule is
grown on two thirds of the labelled documents by adding the threshold with the best information
gain, then pruned on the other third. The documents it covers are removed before the next rule.

Each step is one aggregation over all labelled documents and collects only a bounded-size histogram
to the driver. The final list is a single ``CASE WHEN`` expression. No Python runs on executors.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rxtract.functions.text import prevent_inlining
from rxtract.llm.support.labels import deduplicate_labels
from rxtract.llm.text_statistics import text_statistics
from rxtract.sources.storage import Scratch, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each feature is an integer ratio of two statistics, given as (scale, numerator, denominator).
FEATURES = {
    "repeat_word_percent": (100, "n_repeat_words", "n_words"),
    "distinct_word_percent": (100, "n_distinct_words", "n_words"),
    "dup_line_percent": (100, "n_dup_lines", "n_lines"),
    "symbol_percent": (100, "n_symbols", "word_chars"),
    "capital_percent": (100, "n_capitals", "word_chars"),
    "non_letter_percent": (100, "n_non_letters", "word_chars"),
    "chars_per_ten_words": (10, "word_chars", "n_words"),
    "words_per_line": (1, "n_words", "n_lines"),
}
_BINNING_THRESHOLD = 200


class Condition(NamedTuple):
    """A predicate: ``feature >= threshold`` if ``at_least``, otherwise ``feature < threshold``."""

    feature: str
    at_least: bool
    threshold: int

    def holds(self) -> Column:
        """Return the predicate as a boolean column over a statistics table."""
        value = _compute_feature(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. Documents that match no rule are kept."""

    rules: tuple[Rule, ...]

    def rejecting_rule(self) -> Column:
        """Return the text of the first rule that matches a statistics row, or null if none does."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_rule(rule), " and ".join(map(str, rule))
            )
        return case_expr


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the :func:`text_statistics` of each row as a materialised DataFrame.

    ``base_failed`` flags texts with fewer than 50 words, including null and empty ones, and texts
    in which over half the words are repeated. Duplicate rows and null ids are preserved; other
    columns are ignored. Empty input returns an empty result.
    """
    stats_df = docs.select(
        "doc_id", prevent_inlining(text_statistics("text")).alias("statistics")
    )
    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )
    return materialize(
        stats_df.select("doc_id", "statistics.*").withColumn("base_failed", base_failed)
    )


def apply_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``rule``, the first matching learned rule, and ``kept``, true if no rule rejects the row."""
    evaluated_df = statistics.withColumn("rule", rules.rejecting_rule())
    return evaluated_df.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.75,
) -> DecisionList:
    """Learn to predict label 0 in ``labels(doc_id, label)`` for documents that pass the base rules.

    The list ends before the first rule whose Laplace-smoothed precision is below ``min_precision``.
    Null ids and labels are ignored, and conflicting labels resolve to 1. Ties in gain are broken by
    the wider gap between values, then by the feature name that sorts last. If there are no labels,
    the list is empty.
    """
    labelled_df = statistics.filter(~col("base_failed")).drop("label")
    labelled_df = labelled_df.join(deduplicate_labels(labels), "doc_id")
    in_pruning_set = pmod(xxhash64("doc_id"), 3) == 0
    rules = []
    with Scratch(statistics.sparkSession) as scratch:
        uncovered_df = scratch.save(labelled_df)
        while len(rules) < max_rules:
            grown_rule = _grow_rule(
                uncovered_df.filter(~in_pruning_set), max_conditions
            )
            rule, precision = (
                _prune_rule(grown_rule, uncovered_df, in_pruning_set)
                if grown_rule
                else ((), 0)
            )
            if not rule or precision < min_precision:
                break
            rules.append(rule)
            uncovered_df = uncovered_df.filter(~_matches_rule(rule))
    return DecisionList(tuple(rules))


def _grow_rule(df: DataFrame, max_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions:
        gain, _, condition = max(
            _iter_candidate_splits(df.filter(_matches_rule(rule))), default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule += (condition,)
    return rule


def _iter_candidate_splits(df: DataFrame) -> Iterator[tuple[float, int, Condition]]:
    """Yield ``(gain, gap, condition)`` for thresholds halfway between adjacent observed values."""
    feature_map = create_map(
        *[
            c
            for name in FEATURES
            for c in (lit(name), _round_down_to_bin(_compute_feature(name)))
        ]
    )
    histogram = (
        df.select("label", explode(feature_map).alias("feature", "value"))
        .groupBy("feature", "value")
        .agg(count_if(col("label") == 0).alias("bad"), count("*").alias("all"))
    )
    for feature, bins in groupby(sorted(histogram.collect()), lambda row: row.feature):
        bins = list(bins)
        num_bad = sum(row.bad for row in bins)
        total = sum(row.all for row in bins)
        bad_below = total_below = 0
        for lower, upper in pairwise(bins):
            bad_below = bad_below + lower.bad
            total_below = total_below + lower.all
            gap = upper.value - lower.value
            threshold = (
                upper.value - gap // 2
                if lower.value < _BINNING_THRESHOLD
                else upper.value
            )
            split_counts = {
                False: (bad_below, total_below),
                True: (num_bad - bad_below, total - total_below),
            }
            for at_least, (bad_covered, total_covered) in split_counts.items():
                if bad_covered:
                    gain = bad_covered * math.log2(
                        bad_covered * total / (total_covered * num_bad)
                    )
                    yield gain, gap, Condition(feature, at_least, threshold)


def _prune_rule(
    rule: Rule, df: DataFrame, in_pruning_set: Column
) -> tuple[Rule, float]:
    """Return the shortest rule prefix with the best pruning-set score, and its precision on all rows."""
    prefixes = [rule[: n + 1] for n in range(len(rule))]
    is_bad = col("label") == 0

    def compute_metrics(matches: Column) -> Column:
        true_pos = count_if(matches & in_pruning_set & is_bad)
        false_pos = count_if(matches & in_pruning_set & ~is_bad)
        precision = (count_if(matches & is_bad) + 1) / (count_if(matches) + 2)
        return struct((true_pos - false_pos).alias("net"), precision.alias("precision"))

    metrics = df.agg(
        array(*[compute_metrics(_matches_rule(prefix)) for prefix in prefixes])
    ).first()[0]
    prefix, best_metrics = max(
        zip(prefixes, metrics, strict=True), key=lambda pair: pair[1].net
    )
    return prefix, best_metrics.precision


def _matches_rule(rule: Sequence[Condition]) -> Column:
    return reduce(and_, [condition.holds() for condition in rule], lit(True))


def _compute_feature(name: str) -> Column:
    scale, numerator, denominator = FEATURES[name]
    return expr(f"{scale} * {numerator} div greatest({denominator}, 1)")


def _round_down_to_bin(value: Column) -> Column:
    """Round large values down to two significant digits to bound the histogram size."""
    bin_width = F.pow(10, length(value.cast("string")) - 2).cast("long")
    return when(value < _BINNING_THRESHOLD, value).otherwise(value - value % bin_width)
