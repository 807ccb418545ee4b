"""Fallback parser for replies that need ``ast.literal_eval``. Runs in Python workers."""

import ast
import warnings

import pyarrow as pa
import pyarrow.compute as pc

_LITERAL_EVAL_ERRORS = (
    SyntaxError,
    ValueError,
    TypeError,
    OverflowError,
    MemoryError,
    RecursionError,
)
_PARSE_RESULT_TYPE = pa.struct([("items", pa.list_(pa.string()))])


def literal_items(reply: str) -> list[str | None] | None:
    """Return a list or tuple literal's items, None for other literals, or ``[]`` on failure."""
    try:
        value = ast.literal_eval(reply)
        if not isinstance(value, (list, tuple)):
            return None
        return [None if item is None else _item_to_string(item) for item in value]
    except _LITERAL_EVAL_ERRORS:
        return []


def _item_to_string(item: object) -> str:
    if isinstance(item, str):
        # Escapes can produce surrogates, which are invalid UTF-8: combine pairs, replace lone ones.
        return item.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    if isinstance(item, (list, tuple)):
        return f"[{', '.join(map(_item_to_string, item))}]"
    if isinstance(item, bool):
        return str(item).lower()
    return "null" if item is None else str(item)


def read_literals(replies: pa.Array) -> pa.Array:
    """Parse each reply into a ``struct<items>``, preserving nulls. Duplicates are parsed once."""
    encoded = pc.dictionary_encode(replies)
    with warnings.catch_warnings(action="ignore"):
        parsed = [
            {"items": literal_items(reply)} for reply in encoded.dictionary.to_pylist()
        ]
    return pa.array(parsed, _PARSE_RESULT_TYPE).take(encoded.indices)
