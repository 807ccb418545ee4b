"""Content-based weak labels for crawled pages, used to learn URL templates without hand labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    regexp_count,
    regexp_replace,
    size,
    when,
)

from rxtract.functions.text import prevent_inlining, tokens
from rxtract.llm.text_statistics import SYMBOLS

# Words typical of gambling, drug, adult and advertising spam.
SPAM_WORDS = tuple("ads adult bets betting casino pills poker porn spam viagra".split())

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1>|$)|<!--.*?(?:-->|$)|<[^<>]*>|&#?\w+;"
)


def label_pages(
    pages: DataFrame, spam_words: tuple[str, ...] = SPAM_WORDS
) -> DataFrame:
    """Return ``url`` and a weak ``bad`` label for each row of ``pages(url, html)``.

    A page is bad if its visible text has a spam word, a symbol-to-word ratio above 0.5, or a
    distinct-word ratio below 0.2. Individual labels are noisy, so templates are scored over many
    pages. The label is null if ``html`` is null or has no visible words. Extra columns are ignored.
    """
    visible_text = prevent_inlining(regexp_replace("html", _MARKUP_PATTERN, " ")).alias(
        "text"
    )
    tokenized = pages.select("url", visible_text).withColumn(
        "words", prevent_inlining(tokens("text"))
    )
    n_words = size("words")
    is_bad = (
        col("text").rlike(rf"(?i)\b(?:{'|'.join(spam_words)})\b")
        | (2 * regexp_count("text", lit(f"[{SYMBOLS}!]")) > n_words)
        | (5 * size(array_distinct("words")) < n_words)
    )
    return tokenized.select("url", when(n_words > 0, is_bad).alias("bad"))
