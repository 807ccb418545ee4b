"""Text statistics for quality filtering, computed over full texts with native column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rxtract.functions.text import null_to_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all 0 for null or empty text. Words are split on ASCII whitespace.

    ``n_words``, ``word_chars``  Words, and the code points in them.
    ``n_symbols``                Characters in ``#*$%&|<>``.
    ``n_dup_lines``              Non-blank lines that duplicate an earlier line.
    ``n_repeat_words``           Words covered by a word trigram that occurs more than once.
    ``n_lines``                  Non-blank lines.
    ``n_distinct_words``         Distinct words.
    ``n_capitals``               Uppercase letters.
    ``n_non_letters``            Non-letter characters within words.
    """
    text = null_to_empty(text)

    def count_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))

    def build_statistics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars(f"[{SYMBOLS}]+"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": count_chars(r"\p{Lu}+"),
            "n_non_letters": count_chars(r"[^\p{L}\s]+"),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _bind_once(
        array(words, lines), lambda pair: build_statistics(pair[0], pair[1])
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams, sorting within the row to avoid a shuffle."""

    def get_trigram(start: Column) -> Column:
        return concat_ws(" ", *[get(words, start + shift) for shift in range(3)])

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_trigrams, index - 1)
            next_entry = get(sorted_trigrams, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        spans = transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda e: sequence(e["at"], e["at"] + 2),
        )
        return size(array_distinct(flatten(spans)))

    starts = sequence(lit(0), size(words) - 3)
    trigrams = transform(
        starts,
        lambda start: struct(get_trigram(start).alias("window"), start.alias("at")),
    )
    return when(
        size(words) > 3, _bind_once(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside other lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]
