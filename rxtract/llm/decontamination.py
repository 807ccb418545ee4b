"""Detect documents that contain an exact or approximate copy of a benchmark item.

The benchmark is indexed in blocks of bounded size (:mod:`rxtract.llm.cgk`), and every block is
matched map-side against all documents. Each candidate is then verified by its exact edit distance.
Matching needs no shuffle, so duplicate items or documents cannot cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from rxtract.llm.cgk import ItemIndex, Texts, substring_edit_distance
from rxtract.llm.support.arrays import merge_spans, runs
from rxtract.llm.support.columns import apply_batched_udf

BLOCK_BYTES = 1 << 20

_SLICE_BYTES = 4 << 20
_MATCHES_TYPE = "array<struct<item_id: bigint, distance: int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32()})
)


def find_benchmark_matches(
    text: Column | str,
    benchmark: DataFrame,
    *,
    edit_rate: float = 0.1,
    target_recall: float = 0.98,
    passage_words: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Return ``item_id`` and ``distance`` for each ``benchmark(item_id, text)`` item in the text.

    Full texts and items are compared as UTF-8, ignoring case, ASCII punctuation and spacing. An
    item matches if its byte edit distance to some substring is at most ``edit_rate`` times its
    length. There are no false positives. A warning is logged if recall at the full edit rate is
    below ``target_recall``. A match must preserve some of the item's word starts.

    With ``passage_words``, a longer item also matches if any of its passages of that many words
    does. Passages overlap by half, so any excerpt 1.5 times that length contains a full passage.
    Each ``item_id`` is listed once, with the minimum distance across its passages or texts.

    Null or blank texts never match. Neither do null items, or items shorter than 16 bytes, which
    ordinary prose would contain by chance. Duplicate items count once, different items with the
    same text all match, and a null ``item_id`` is reported as null. The result array is sorted. An
    empty benchmark gives no matches, and extra benchmark columns are ignored. Rows are evaluated
    independently.
    """
    if passage_words > 0:
        benchmark = _with_passages(benchmark, passage_words)
    block_matches = [
        apply_batched_udf(
            _BenchmarkMatcher(
                ids,
                ItemIndex(Texts.normalised(texts), edit_rate, target_recall),
                edit_rate,
            ),
            _MATCHES_TYPE,
            text,
            slice_size=_SLICE_BYTES,
        )
        for ids, texts in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    empty_array = array().cast(_MATCHES_TYPE)
    return aggregate(
        sort_array(concat(empty_array, *block_matches)), empty_array, _append_if_new
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop rows whose ``text`` is matched by :func:`find_benchmark_matches`; keep all columns."""
    return docs.filter(
        size(find_benchmark_matches("text", benchmark, **match_options)) == 0
    )


@dataclass(frozen=True)
class _BenchmarkMatcher:
    item_ids: list[int | None]
    index: ItemIndex
    edit_rate: float

    def __call__(self, batch: pa.Array) -> pa.Array:
        texts = Texts.normalised(batch)
        matches = [[] for _ in range(len(batch))]
        text_idx, item_idx, match_starts = self.index.candidates(texts)
        for offset, count in zip(*runs(text_idx, item_idx), strict=True):
            pattern = self.index.items.text(item_idx[offset])
            text = texts.text(text_idx[offset])
            max_edits = int(self.edit_rate * len(pattern))
            distance = _min_edit_distance(
                pattern, text, match_starts[offset : offset + count], max_edits
            )
            if distance <= max_edits:
                matches[text_idx[offset]].append(
                    (self.item_ids[item_idx[offset]], distance)
                )
        return pa.array(matches, _MATCHES_ARROW_TYPE)


def _min_edit_distance(
    pattern: bytes, text: bytes, starts: np.ndarray, max_edits: int
) -> int:
    if pattern in text:
        return 0
    regions = merge_spans(
        np.maximum(starts - max_edits, 0), starts + len(pattern) + max_edits
    )
    return min(
        substring_edit_distance(pattern, text[a:b])
        for a, b in zip(*regions, strict=True)
    )


def _append_if_new(listed: Column, match: Column) -> Column:
    last_match = try_element_at(listed, lit(-1))
    is_duplicate = last_match.isNotNull() & last_match["item_id"].eqNullSafe(
        match["item_id"]
    )
    return when(is_duplicate, listed).otherwise(array_append(listed, match))


def _with_passages(benchmark: DataFrame, passage_words: int) -> DataFrame:
    """Union the items with overlapping passages of the longer ones, under the same ``item_id``."""
    items = benchmark.select("item_id", "text")
    tokenized = items.select(
        "item_id", regexp_extract_all("text", lit(r"\S+"), 0).alias("words")
    )
    last_start = size("words") - passage_words + 1
    starts = array_append(
        sequence(lit(1), last_start, lit(max(passage_words // 2, 1))), last_start
    )
    passages = transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start, passage_words))
    )
    return items.union(
        tokenized.filter(last_start > 1).select("item_id", explode(passages))
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[list, pa.Array]]:
    """Yield item ids and texts in blocks of about ``block_bytes``, in deterministic order."""
    items = benchmark.select(col("item_id").cast("long"), col("text").cast("binary"))
    ids, texts, n_bytes = [], [], 0
    for item in (
        items.dropna(subset="text").distinct().orderBy(*items.columns).toLocalIterator()
    ):
        ids.append(item.item_id)
        texts.append(bytes(item.text))
        n_bytes += len(item.text)
        if n_bytes >= block_bytes:
            yield ids, pa.array(texts)
            ids, texts, n_bytes = [], [], 0
    if ids:
        yield ids, pa.array(texts)
