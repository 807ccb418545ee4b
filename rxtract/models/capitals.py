"""Rule-based baseline that treats every capitalised token as an entity name."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from rxtract.functions.text import null_to_empty


def capitalised_tokens(sentence: Column | str) -> Column:
    """Extract the tokens that start with A-Z, preserving order and duplicates."""
    return regexp_extract_all(null_to_empty(sentence), lit(r"[A-Z](?<!\S[A-Z])\S*"), 0)
