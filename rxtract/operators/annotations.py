"""Summary statistics and data quality checks for the annotated dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    length,
    lower,
    posexplode_outer,
    substr,
    when,
    zeroifnull,
)

from rxtract.functions.text import prevent_inlining, is_blank
from rxtract.names import SPLITS


def summarize_splits(annotated: DataFrame) -> DataFrame:
    """Return example, unlabelled, mention and entity counts and max sentence length per split."""
    mentions = annotated.select(
        "split", length("sentence").alias("chars"), col("spans.text").alias("texts")
    ).select(
        "split",
        "chars",
        posexplode_outer(array_compact("texts")).alias("index", "text"),
    )
    # Count each example once: on its first mention, or on its null row if it has no mentions.
    entity_stats = mentions.groupBy("split", lower("text").alias("name")).agg(
        count_if(zeroifnull("index") == 0).alias("examples"),
        count("text").alias("mentions"),
        F.max("chars").alias("chars"),
    )
    unlabelled_count = when(col("name").isNull(), col("examples")).otherwise(0)
    return entity_stats.groupBy("split").agg(
        F.sum("examples").alias("example_count"),
        F.sum(unlabelled_count).alias("unlabelled_count"),
        F.sum("mentions").alias("mention_count"),
        count("name").alias("entity_count"),
        F.max("chars").alias("max_sentence_chars"),
    )


def find_annotation_problems(annotated: DataFrame) -> DataFrame:
    """Return one row per example and ``problem``, with the number of ``occurrences``.

    The table is scanned once, and only the problem rows are shuffled.
    """
    record_problems = array(
        when(~col("split").isin(*SPLITS), "unknown_split"),
        when(is_blank("sentence"), "blank_sentence"),
        when(col("spans").isNull(), "null_spans"),
    )
    index = col("index")
    spans = (
        annotated.withColumn("chars", prevent_inlining(length("sentence")))
        .withColumn("starts", prevent_inlining(col("spans.char_start")))
        .select("*", posexplode_outer("spans").alias("index", "span"))
    )
    # Attach record-level problems to the first span, or to the null row if there are no spans.
    # In Spark 4.1 the code generated for array_append can append a stale value in place of null.
    problems = concat(
        when(zeroifnull(index) == 0, record_problems).otherwise(array()),
        array(when(index.isNotNull(), _classify_span_problem())),
    )
    return (
        spans.select("example_id", explode(problems).alias("problem"))
        .filter(col("problem").isNotNull())
        .groupBy("example_id", "problem")
        .agg(count("*").cast("int").alias("occurrences"))
    )


def _classify_span_problem() -> Column:
    text = col("span.text")
    start = col("span.char_start")
    end = col("span.char_end")
    in_range = (start >= 0) & (start < end) & (end <= col("chars"))
    span_keys = arrays_zip("spans.text", "spans.char_start", "spans.char_end")
    # Compare start offsets first to skip the more expensive full comparison for nearly all spans.
    is_duplicate_start = array_position("starts", start) <= col("index")
    is_duplicate_span = array_position(span_keys, get(span_keys, "index")) <= col(
        "index"
    )
    return (
        when(text.isNull(), "null_text")
        .when(~in_range.eqNullSafe(True), "bad_offsets")
        .when(substr("sentence", start + 1, end - start) != text, "text_mismatch")
        .when(is_duplicate_start & is_duplicate_span, "repeated_span")
    )
