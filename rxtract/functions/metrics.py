"""Column expressions for computing evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    call_function,
    coalesce,
    lit,
    lower,
    transform,
    try_divide,
    when,
)

from rxtract.functions.text import as_column, empty_string_array


def to_entity_set(items: Column | str) -> Column:
    """Lowercase and deduplicate the items without trimming them.

    A null array becomes an empty array, and a null item becomes the string ``none``.
    """
    lowercased = transform(items, lambda item: coalesce(lower(item), lit("none")))
    return coalesce(array_distinct(lowercased), empty_string_array())


def to_non_null_entity_set(items: Column | str) -> Column:
    """Like :func:`to_entity_set`, but drop null items. Preserves first-occurrence order."""
    lowercased = transform(array_compact(items), lambda item: lower(item))
    return coalesce(array_distinct(lowercased), empty_string_array())


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f1(precision: Column | str, recall: Column | str) -> Column:
    """Return the harmonic mean of precision and recall, or 0 if their sum is 0."""
    precision = as_column(precision)
    recall = as_column(recall)
    return safe_divide(2 * precision * recall, precision + recall)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), as_column(value))


def format_score(value: Column | str) -> Column:
    """Format to two decimal places, rounding the binary floating-point value half to even."""
    return call_function("format_number", as_column(value), lit("0.00"))
