"""A small logistic regression token tagger that reports its loss after each training epoch.

The log-odds of a token being an entity are the sum of its suffix weight and its previous-token
weight. The number of weights grows with the vocabulary, so they are stored in a table and joined.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count_if,
    exp,
    explode,
    get,
    greatest,
    lit,
    log1p,
    lower,
    map_from_arrays,
    right,
    zeroifnull,
)

from rxtract.functions.metrics import to_non_null_entity_set, safe_divide
from rxtract.functions.text import null_to_empty, tokens
from rxtract.names import GROUND_TRUTH_COL
from rxtract.relational.joins import fits_broadcast
from rxtract.relational.rows import explode_items
from rxtract.sources.storage import Scratch

SUFFIX_CHARS = 4
LEARNING_RATE = 2.0

_FEATURES = ("suffix", "previous")
_SPLITS = ("train", "eval")


@dataclass(frozen=True)
class Epoch:
    """Model state after an epoch. ``features`` holds each feature's weight, error and losses."""

    number: int
    features: DataFrame

    def weights(self) -> DataFrame:
        """Return ``feature`` and ``weight`` for every feature seen in training."""
        return self.features.filter(col("train_uses") > 0).select("feature", "weight")

    def losses(self) -> dict[str, float | None]:
        """Return the mean ``train_loss`` and ``eval_loss`` per token."""
        mean_exprs = [
            f"try_divide(sum({split}_loss), sum({split}_uses)) {split}_loss"
            for split in _SPLITS
        ]
        return self.features.selectExpr(*mean_exprs).first().asDict()


def train(
    train_examples: DataFrame, eval_examples: DataFrame, epochs: int, scratch: Scratch
) -> Iterator[Epoch]:
    """Train the tagger and yield its state after each epoch.

    Each weight is updated by ``LEARNING_RATE`` times the mean error of its tokens. A single pass
    per epoch computes both that epoch's losses and the errors for the next update.
    """
    feature_pairs = scratch.save(
        _aggregate_feature_pairs(train_examples, eval_examples)
    )
    compute_metrics = _build_feature_metrics_transform()
    initial_pairs = feature_pairs.withColumns(
        {f"{name}_weight": lit(0.0) for name in _FEATURES}
    )
    features = scratch.save(compute_metrics(initial_pairs))
    join_strategy = (
        "broadcast" if fits_broadcast(features.select("feature", "weight")) else "merge"
    )
    updated_weight = col("weight") + LEARNING_RATE * safe_divide("error", "train_uses")
    for epoch in range(1, epochs + 1):
        weights = features.select("feature", updated_weight).hint(join_strategy)
        weighted_pairs = feature_pairs
        for name in _FEATURES:
            weighted_pairs = weighted_pairs.join(
                weights.toDF(name, f"{name}_weight"), name, "left"
            )
        features = scratch.save(compute_metrics(weighted_pairs))
        yield Epoch(epoch, features)


def _aggregate_feature_pairs(
    train_examples: DataFrame, eval_examples: DataFrame
) -> DataFrame:
    """Count each split's total and labelled tokens per (suffix, previous token) pair.

    Tokens with the same feature pair get the same probability, so training needs only the counts.
    """
    examples = train_examples.withColumn("part", lit("train")).unionByName(
        eval_examples.withColumn("part", lit("eval"))
    )
    sentences = examples.select(
        "part",
        tokens(lower("sentence")).alias("words"),
        to_non_null_entity_set(GROUND_TRUTH_COL).alias("labels"),
    )
    previous_token = null_to_empty(get("words", col("position") - 1))
    is_labelled = array_contains("labels", col("token"))
    count_aggs = []
    for split in _SPLITS:
        count_aggs.append(count_if(col("part") == split).alias(f"{split}_uses"))
        count_aggs.append(
            count_if((col("part") == split) & is_labelled).alias(f"{split}_labelled")
        )
    return (
        explode_items(sentences, "words", "token")
        .groupBy(
            right("token", lit(SUFFIX_CHARS)).alias("suffix"),
            previous_token.alias("previous"),
        )
        .agg(*count_aggs)
        .withColumns({name: concat(lit(f"{name}="), name) for name in _FEATURES})
    )


def _build_feature_metrics_transform() -> Callable[[DataFrame], DataFrame]:
    """Build a transform that aggregates weighted pairs into per-feature weight, error and losses."""
    weights = [zeroifnull(f"{name}_weight") for name in _FEATURES]
    log_odds = sum(weights)
    # Softplus is the log loss of a non-entity token. For an entity token, subtract the log-odds.
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    metric_exprs = {
        "error": col("train_labelled") - col("train_uses") / (1 + exp(-log_odds))
    }
    for split in _SPLITS:
        token_count = col(f"{split}_uses")
        labelled_count = col(f"{split}_labelled")
        metric_exprs |= {
            f"{split}_uses": token_count,
            f"{split}_loss": token_count * softplus - labelled_count * log_odds,
        }
    exploded_weights = explode(map_from_arrays(array(*_FEATURES), array(*weights)))
    feature_cols = [
        exploded_weights.alias("feature", "weight"),
        *map(col, metric_exprs),
    ]
    aggs = [
        F.max("weight").alias("weight"),
        *[F.sum(name).alias(name) for name in metric_exprs],
    ]

    def compute_metrics(weighted_pairs: DataFrame) -> DataFrame:
        return (
            weighted_pairs.withColumns(metric_exprs)
            .select(*feature_cols)
            .groupBy("feature")
            .agg(*aggs)
        )

    return compute_metrics
