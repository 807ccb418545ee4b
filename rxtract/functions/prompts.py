"""Column expressions for formatting model requests and replies."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    lit,
    struct,
    to_json,
)

from rxtract.functions.text import as_column


def request_text(prompt: Column | str, sentence: Column | str) -> Column:
    """Concatenate the prompt and sentence with no separator. A null sentence returns null."""
    return concat(prompt, sentence)


def format_unquoted_reply(items: Column | str) -> Column:
    """Format items as ``[a, b]``, the reply format of baseline models."""
    return concat(lit("["), array_join(items, ", "), lit("]"))


def format_json_reply(items: Column | str) -> Column:
    """Format items as ``["a","b"]``, the target reply format for fine-tuned models."""
    return to_json(items)


def build_chat_messages(
    prompt: Column | str, sentence: Column | str, entities: Column | str
) -> Column:
    """Build the system, user and assistant messages for one training example.

    A null sentence becomes the string ``None``, so that every conversation has a user turn.
    """
    content_by_role = {
        "system": as_column(prompt).cast("string"),
        "user": coalesce(sentence, lit("None")),
        "assistant": format_json_reply(entities),
    }
    return array(
        *[
            struct(lit(role).alias("role"), content.alias("content"))
            for role, content in content_by_role.items()
        ]
    )
