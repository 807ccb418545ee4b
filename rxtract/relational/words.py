"""Word lookups against a dictionary table that grows with the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from rxtract.functions.text import as_column, prevent_inlining
from rxtract.relational.joins import fits_broadcast, deterministic_salt
from rxtract.sources.storage import Scratch

MAX_COMMON_WORDS = 200_000


def join_dictionary(
    uses: DataFrame,
    dictionary_df: DataFrame,
    word: str,
    row_id: Column | str,
    where: Column | str,
    scratch: Scratch | None = None,
    can_broadcast: bool | None = None,
) -> DataFrame:
    """Left join the word occurrences in ``uses`` to a dictionary, then filter by ``where``.

    Adds the dictionary's columns and a ``listed`` flag that is true for matched words; all are null
    for unmatched words. The dictionary must be a materialized table with one row per word, and is
    broadcast if small enough. Callers that reuse it can pass the result of ``fits_broadcast`` as
    ``can_broadcast`` to skip the size check.

    For a larger dictionary, only the entries for a bounded number of frequent words are broadcast.
    This resolves nearly all occurrences without a shuffle, and ``where`` drops most of them. The
    remaining rows are shuffled, and only rare words, which cannot be hot keys, are matched against
    the full dictionary. The intermediate word counts are stored in ``scratch`` if given, and
    otherwise kept until the application exits.
    """
    entries_df = dictionary_df.withColumn("listed", lit(True))
    if fits_broadcast(dictionary_df) if can_broadcast is None else can_broadcast:
        return uses.join(broadcast(entries_df), word, "left").filter(where)

    scratch = scratch or Scratch(uses.sparkSession)
    frequent_df = _get_frequent_words(scratch.save(uses.groupBy(word).count()), word)
    frequent_df = frequent_df.join(entries_df, word, "left").withColumn(
        "settled", lit(True)
    )
    frequent_df = scratch.save(
        frequent_df.withColumn("short", _hash_long_word(word)).drop(word)
    )
    is_resolved = col("settled").isNotNull()
    remaining_df = (
        uses.withColumn("short", _hash_long_word(word))
        .join(broadcast(frequent_df), "short", "left")
        .filter(~is_resolved | as_column(where))
        .withColumn(
            "piece",
            when(is_resolved | isnull(word), deterministic_salt(row_id)).otherwise(-1),
        )
    )
    entry_cols = [name for name in entries_df.columns if name != word]
    # Spark would constant-fold a plain literal out of the join keys, defeating the salting.
    rare_salt = prevent_inlining(lit(-1)).alias("piece")
    rare_lookup_df = entries_df.select(
        word, struct(*entry_cols).alias("entry"), rare_salt
    )
    return (
        remaining_df.join(rare_lookup_df, [word, "piece"], "left")
        .withColumns({name: coalesce(name, col("entry")[name]) for name in entry_cols})
        .drop("short", "settled", "piece", "entry")
        .filter(where)
    )


def _get_frequent_words(counts_df: DataFrame, word: str) -> DataFrame:
    is_frequent = (
        col("count") >= counts_df.agg(F.sum("count")).scalar() / MAX_COMMON_WORDS
    )
    return counts_df.filter(is_frequent).select(word)


def _hash_long_word(word: str) -> Column:
    """Replace long words with their SHA-256 digest to bound the size of broadcast keys.

    Unhashed words are shorter than a digest, so they cannot collide with one.
    """
    return when(octet_length(word) < 64, col(word)).otherwise(sha2(word, 256))
