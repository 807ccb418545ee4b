"""Drug name tagger that uses word-form and context features to generalise to unseen names."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    right,
    sort_array,
    transform,
    when,
    zip_with,
)

from rxtract.functions.text import (
    prevent_inlining,
    empty_string_array,
    tokens,
    trim_whitespace,
)
from rxtract.models.classifier import (
    Classifier,
    suffix_features,
    named_features,
    word_shape,
)
from rxtract.models.lexicon import count_token_labels
from rxtract.names import GROUND_TRUTH_COL
from rxtract.relational.rows import explode_items
from rxtract.relational.words import join_dictionary
from rxtract.sources.storage import materialize

# Words that are frequent but rarely labelled as entities are treated as stop words.
STOP_WORD_MIN_COUNT = 20
STOP_WORD_MAX_LABEL_RATE = 0.01

_NEIGHBOUR_OFFSETS = {"before2": -2, "before1": -1, "after1": 1, "after2": 2}


@dataclass(frozen=True)
class EntityTagger:
    """Filters out stop words, which make up most of any text, and classifies the other tokens."""

    ordinary_words: DataFrame
    classifier: Classifier

    @classmethod
    def fit(cls, examples: DataFrame) -> "EntityTagger":
        """Train the tagger to predict whether a token is part of an annotated entity name."""
        entity_tokens = tokens(lower(array_join(GROUND_TRUTH_COL, " ")))
        total_count = col("use_count")
        labelled_count = col("labelled_count")
        stop_words = materialize(
            count_token_labels(examples, labels=entity_tokens)
            .filter(
                (total_count >= STOP_WORD_MIN_COUNT)
                & (labelled_count <= total_count * STOP_WORD_MAX_LABEL_RATE)
            )
            .select(col("token").alias("word"))
        )
        label = array_contains("name_words", col("word")).alias("label")
        annotated = examples.withColumn("name_words", entity_tokens)
        candidates = _extract_tokens_with_context(
            annotated, stop_words, "example_id", label
        ).drop("example_id")
        candidate_counts = candidates.groupBy(*candidates.columns).count()
        return cls(
            stop_words,
            Classifier.fit(candidate_counts.withColumn("terms", _build_features())),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "EntityTagger":
        """Load a tagger written by :meth:`save`."""
        stop_words = spark.read.schema("word string").parquet(
            f"{model_dir}/ordinary_words"
        )
        return cls(stop_words, Classifier.load(f"{model_dir}/classifier"))

    def save(self, model_dir: str) -> None:
        """Save the tagger to a new directory."""
        self.ordinary_words.write.parquet(f"{model_dir}/ordinary_words")
        self.classifier.save(f"{model_dir}/classifier")

    def predict(self, sentences: DataFrame, row_id: str) -> DataFrame:
        """Return ``row_id`` and ``predicted``: the verbatim entity names, in order of appearance.

        Adjacent tagged tokens are merged into one span, such as a drug and its salt.
        """
        sentences = sentences.select(row_id, "sentence")
        candidates = _extract_tokens_with_context(
            sentences, self.ordinary_words, row_id, "position"
        )
        tagged_position = when(col("probability") >= 0.5, col("position"))
        positions = (
            self.classifier.with_probability(candidates, _build_features())
            .groupBy(row_id)
            .agg(sort_array(collect_list(tagged_position)).alias("tagged"))
        )
        span_starts = array_except(
            "tagged", transform("tagged", lambda position: position + 1)
        )
        span_ends = array_except(
            "tagged", transform("tagged", lambda position: position - 1)
        )

        def extract_span(start: Column, end: Column) -> Column:
            return trim_whitespace(
                array_join(F.slice("spaced", start + 1, end - start + 1), "")
            )

        tokens_with_whitespace = regexp_extract_all("sentence", lit(r"\S+\s*"), 0)
        entities = coalesce(
            zip_with(span_starts, span_ends, extract_span), empty_string_array()
        )
        return (
            sentences.join(positions, row_id, "left")
            .withColumn("spaced", prevent_inlining(tokens_with_whitespace))
            .select(row_id, entities.alias("predicted"))
        )


def _extract_tokens_with_context(
    sentences: DataFrame, stop_words: DataFrame, row_id: str, *extra_cols: Column | str
) -> DataFrame:
    """Return one row per token, excluding stop words, with its lower-cased neighbours."""
    tokenised = sentences.withColumn("tokens", tokens("sentence"))
    neighbours = [
        get("tokens", col("position") + offset).alias(name)
        for name, offset in _NEIGHBOUR_OFFSETS.items()
    ]
    words = (
        explode_items(tokenised, "tokens", "token")
        .withColumn("word", lower("token"))
        .select(row_id, *extra_cols, "token", "word", *neighbours)
    )
    candidates = join_dictionary(
        words, stop_words, "word", row_id, where=isnull("listed")
    )
    return candidates.drop("listed").withColumns(
        {name: lower(name) for name in _NEIGHBOUR_OFFSETS}
    )


def _build_features() -> Column:
    return named_features(
        word=col("word"),
        shape=concat_ws(" ", word_shape("token"), isnull("before1").cast("string")),
        before=col("before1"),
        after=col("after1"),
        two_before=concat_ws(" ", "before2", "before1"),
        two_after=concat_ws(" ", "after1", "after2"),
        ending_before=right("before1", lit(3)),
        **suffix_features("word"),
    )
