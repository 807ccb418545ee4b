"""Parse a model's free-text reply into ``array<string>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    from_json,
    get,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    transform,
    when,
)

from rxtract.functions.python_literal import read_literals
from rxtract.functions.text import (
    as_column,
    empty_string_array,
    null_to_empty,
    trim_whitespace,
)
from rxtract.names import BASELINE_KIND

# By default, Spark's JSON reader accepts single quotes and NaN, and rejects long values.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# A reply that is a single bracketed list (Java's $ allows a trailing newline), and its separators.
_BRACKETED_LIST_PATTERN = r"^\[([^\]]+)\]$"
_COMMA_PATTERN = r",\s*"
_WHITESPACE_PATTERN = r"\s+"

# The first bracket pair within a single line. Anchoring at line starts keeps matching linear.
_FIRST_LIST_PATTERN = r"(?md)^[^\[\n]*+(\[[^\]\n]*+\])"

# A list of quoted strings without escapes, whose items can be extracted verbatim. Possessive
# quantifiers keep Java from recursing once per item, which overflows the stack on long, repetitive
# replies.
_SIMPLE_STRING_PATTERN = r"""(?:"[^"\\\n\r\x00]*+"|'[^'\\\n\r\x00]*+')"""
_OPTIONAL_WHITESPACE = r"[ \t\n]*+"
_SIMPLE_LIST_PATTERN = rf"\A[ \t]*+\n*+\[{_OPTIONAL_WHITESPACE}(?:{_SIMPLE_STRING_PATTERN}{_OPTIONAL_WHITESPACE}(?:,{_OPTIONAL_WHITESPACE}|(?=\])))*+\][ \t]*+\n*+\z"
_QUOTED_ITEM_PATTERN = r"""(?s)(["'])(.*?)\1"""

# An empty reply, or prose or a list that starts with an unquoted word. The only words that can
# start a literal are the constants, set() and the string prefixes, which have at most two letters.
_NON_LITERAL_PATTERN = r"\A[\s\[]*+(?:\z|(?!Non|Tru|Fal|set)[A-Za-z]{3})"


def strict_list(reply: Column | str) -> Column:
    """Split a reply of the exact form ``[a, b]`` on commas.

    Quotes, case and empty items are preserved. Any other reply returns an empty array, and null
    returns null.
    """
    return _split_bracketed(as_column(reply), _COMMA_PATTERN)


def tolerant_list(reply: Column | str) -> Column:
    """Parse like :func:`strict_list`, but split on whitespace if the list has no commas.

    Single quotes are removed, so ``['a' 'b']`` yields ``a`` and ``b``.
    """
    reply = as_column(reply)
    items = when(
        reply.contains(","), _split_bracketed(reply, _COMMA_PATTERN)
    ).otherwise(_split_bracketed(reply, _WHITESPACE_PATTERN))
    return transform(items, lambda item: replace(item, lit("'")))


def literal_list(reply: Column | str) -> Column:
    """Parse the reply as a Python literal, without executing it.

    Returns the items as strings for a list or tuple, null for any other literal, and an empty array
    for a non-literal. Nearly all replies are lists of plain quoted strings or start with an
    unquoted word. These are handled in the JVM; only the rest fall back to a Python UDF.
    """
    reply = null_to_empty(reply)
    udf_input = when(
        ~reply.rlike(rf"\A(?:{_SIMPLE_LIST_PATTERN}|{_NON_LITERAL_PATTERN})"), reply
    )
    parsed = arrow_udf(read_literals, "struct<items: array<string>>")(udf_input)
    return (
        when(parsed.isNotNull(), parsed["items"])
        .when(reply.rlike(_NON_LITERAL_PATTERN), empty_string_array())
        .otherwise(regexp_extract_all(reply, lit(_QUOTED_ITEM_PATTERN), 2))
    )


def embedded_json_list(reply: Column | str) -> Column:
    """Parse the first ``[...]`` in a noisy reply as JSON, returning an empty array on failure."""
    candidate = regexp_extract(reply, _FIRST_LIST_PATTERN, 1)
    # The JSON reader throws internally on each failure, so skip lists with an invalid first token.
    prefiltered = regexp_substr(
        candidate, lit(r'(?s)\A\[\s*+(?:["{\]\d-]|true|false|null).*')
    )
    return coalesce(
        from_json(prefiltered, "array<string>", STRICT_JSON), empty_string_array()
    )


def parse_reply_by_model_kind(reply: Column | str, model_kind: Column | str) -> Column:
    """Parse baseline replies with :func:`strict_list` and all others with :func:`literal_list`."""
    is_baseline = as_column(model_kind) == BASELINE_KIND
    # Spark evaluates a Python UDF on every row regardless of the branch, so null out other replies.
    tuned_reply = when(~is_baseline, as_column(reply))
    return when(is_baseline, strict_list(reply)).otherwise(literal_list(tuned_reply))


def reply_form(reply: Column | str) -> Column:
    """Classify how a reply matches or deviates from the requested list format."""
    text = trim_whitespace(null_to_empty(reply))
    return (
        when(text == "", "missing")
        .when(~text.contains("["), "no_list")
        .when(~text.rlike(r"\A[^\[]*+\[[^\]]*+\]"), "unclosed")
        .when(~text.startswith("["), "text_before")
        .when(instr(text, "]") < length(text), "text_after")
        .when(text.rlike(r"\A\[\s*+\]"), "empty_list")
        .when(text.rlike(r'\A\[\s*+"'), "double_quoted")
        .when(text.rlike(r"\A\[\s*+'"), "single_quoted")
        .otherwise("bare")
    )


def _split_bracketed(reply: Column, separator: str) -> Column:
    body = get(regexp_extract_all(reply, lit(_BRACKETED_LIST_PATTERN), 1), 0)
    return when(
        reply.isNotNull(), coalesce(split(body, separator), empty_string_array())
    )


CLEANERS = {
    "strict": strict_list,
    "tolerant": tolerant_list,
    "literal": literal_list,
    "json": embedded_json_list,
}
