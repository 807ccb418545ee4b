"""Column expressions for tokenization, whitespace handling and identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_replace,
    split,
)

# The characters that \s matches in Spark's regular expressions.
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression so that Spark does not recompute it in downstream filters or lambdas.

    The optimizer inlines an ordinary column's expression wherever the column is used, but it does
    not inline through a generator.
    """
    return explode(array(value))


def empty_string_array() -> Column:
    """Return an empty ``array<string>``."""
    return array().cast("array<string>")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only ASCII whitespace."""
    return ~null_to_empty(text).rlike(r"\S")


def tokens(sentence: Column | str) -> Column:
    """Split on ASCII whitespace into non-empty tokens. Null returns an empty array."""
    return array_remove(split(null_to_empty(sentence), r"\s+"), "")


def sanitize_identifier(name: Column | str) -> Column:
    """Lowercase the name and replace each character outside a-z and 0-9 with an underscore."""
    return regexp_replace(lower(name), "[^a-z0-9]", "_")
