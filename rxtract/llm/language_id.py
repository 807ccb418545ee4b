"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams in order. The out-of-place distance from a
document to a language is the sum of absolute rank differences over the n-grams in the document's
profile. An n-gram missing from the language's profile incurs a penalty of that profile's length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from rxtract.llm.support.arrays import (
    iter_bounded_slices,
    mix64,
    lookup_sorted,
    concat_ranges,
    runs,
    struct_array,
)
from rxtract.llm.support.columns import apply_batched_udf, map_batches
from rxtract.llm.support.words import sanitize_utf8

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_SLICE_BYTES = 1 << 18
_SLICE_ROWS = 1 << 10
_COUNTS_SCHEMA = "lang string, gram bigint, uses bigint"
_MAX_PENDING_COUNTS = 1 << 21
# Key layout, from high to low bits: text or language index, n-gram length, hash of the letters.
# The length precedes the hash so that shorter n-grams sort first when frequencies are tied.
_HASH_BITS, _GRAM_BITS = 44, 48
_GRAM_MASK = (1 << _GRAM_BITS) - 1


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles, as an inverted index from sorted n-grams to (language, rank) pairs."""

    languages: list[str]
    grams: np.ndarray
    entry_offsets: np.ndarray
    entry_language: np.ndarray
    entry_rank: np.ndarray
    max_n: int
    language_ranks: int
    document_ranks: int

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the nearest ``lang`` and its ``score`` (1 - normalised distance).

        N-grams are counted over the full text. Ties go to the language that sorts first. If the
        text is null or has no letters, or there are no profiles, the result is ``und`` and 0.
        """
        return_type = "lang string, score double"
        return apply_batched_udf(
            self.identify_batch, return_type, text, slice_size=_SLICE_BYTES
        )

    def identify_batch(self, texts: pa.Array) -> pa.StructArray:
        """Identify the language of each text in a non-empty Arrow array; see :meth:`identify`."""
        slices = iter_bounded_slices(texts, _SLICE_BYTES, _SLICE_ROWS)
        return pa.concat_arrays(
            [self._nearest(texts[row_slice]) for row_slice in slices]
        )

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        text_idx, gram, rank = build_document_profiles(
            texts, self.max_n, self.document_ranks
        )
        max_distance = np.bincount(text_idx, minlength=len(texts)) * self.language_ranks
        gram_idx = lookup_sorted(self.grams, gram)
        entry_counts = np.diff(self.entry_offsets, append=self.entry_offsets[-1])[
            gram_idx
        ]
        entry_idx = concat_ranges(self.entry_offsets[gram_idx], entry_counts)
        rank_diff = np.abs(self.entry_rank[entry_idx] - np.repeat(rank, entry_counts))

        n_cols = len(self.languages) + 1
        flat_idx = (
            np.repeat(text_idx, entry_counts) * n_cols + self.entry_language[entry_idx]
        )
        similarity = np.bincount(
            flat_idx, self.language_ranks - rank_diff, len(texts) * n_cols
        )
        similarity = similarity.reshape(len(texts), n_cols)
        nearest = np.where(
            max_distance > 0, similarity.argmax(axis=1), len(self.languages)
        )
        return struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(nearest),
            score=similarity.max(axis=1) / np.maximum(max_distance, 1),
        )


def fit_language_profiles(
    docs: DataFrame,
    *,
    max_n: int = 4,
    language_ranks: int = 1_000,
    document_ranks: int = 400,
) -> LanguageProfiles:
    """Build a profile for each ``lang`` from the most frequent n-grams in its full ``text`` values.

    Rows with no language or no letters are skipped, duplicate rows are counted each time, and extra
    columns are ignored. Counts are pre-aggregated before the shuffle, which is keyed by n-gram, so
    a dominant language does not become a hot key. Empty input gives a model with no languages.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    if document_ranks > language_ranks:
        raise ValueError("a document's profile cannot be longer than a language's")
    labelled = docs.filter(col("lang").isNotNull()).select("lang", "text")
    partial_counts = map_batches(
        labelled, lambda batches: _count_by_language(batches, max_n), _COUNTS_SCHEMA
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "gram"))
    top_grams = counts.withColumn("place", rank).filter(col("place") <= language_ranks)
    entries = (
        top_grams.limit(MAX_LANGUAGES * language_ranks + 1).toArrow().sort_by("gram")
    )

    languages, language_idx = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    grams = entries["gram"].to_numpy()
    starts, _ = runs(grams)
    return LanguageProfiles(
        languages=languages.tolist(),
        grams=grams[starts],
        entry_offsets=np.append(starts, len(grams)),
        entry_language=language_idx,
        entry_rank=entries["place"].to_numpy() - 1,
        max_n=max_n,
        language_ranks=language_ranks,
        document_ranks=document_ranks,
    )


def build_document_profiles(
    texts: pa.Array, max_n: int, top_k: int
) -> tuple[np.ndarray, ...]:
    """Return text index, n-gram and 0-based rank of each text's ``top_k`` most frequent n-grams."""
    keys, counts = _count_ngrams(texts, np.arange(len(texts)), max_n)
    text_idx = keys >> _GRAM_BITS
    order = np.argsort((text_idx << _GRAM_BITS) - counts, kind="stable")
    starts, lengths = runs(text_idx)
    lengths = np.minimum(lengths, top_k)
    top_idx = order[concat_ranges(starts, lengths)]
    return (
        text_idx[top_idx],
        keys[top_idx] & _GRAM_MASK,
        concat_ranges(np.zeros_like(starts), lengths),
    )


def _count_by_language(
    batches: Iterable[pa.RecordBatch], max_n: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["lang"].dictionary_encode()
        language_idx = encoded.indices.to_numpy().astype(np.int64)
        pending = []
        if len(encoded.dictionary) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        for row_slice in iter_bounded_slices(batch["text"], _SLICE_BYTES):
            keys, counts = _count_ngrams(
                batch["text"][row_slice], language_idx[row_slice], max_n
            )
            pending.append(pa.table({"key": keys, "uses": counts}))
            if (
                row_slice.stop == len(batch)
                or sum(map(len, pending)) > _MAX_PENDING_COUNTS
            ):
                yield _merge_counts(pa.concat_tables(pending), encoded.dictionary)
                pending = []


def _merge_counts(partial_counts: pa.Table, languages: pa.Array) -> pa.RecordBatch:
    totals = partial_counts.group_by("key", use_threads=False).aggregate(
        [("uses", "sum")]
    )
    keys = totals["key"].to_numpy()
    counts = totals["uses_sum"].to_numpy()
    lang = languages.take(keys >> _GRAM_BITS)
    return pa.record_batch({"lang": lang, "gram": keys & _GRAM_MASK, "uses": counts})


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, packed (group, n-gram) keys and their counts.

    An n-gram lies within one run of letters and may include the separator on either side.
    """
    letters, lengths = _extract_letter_code_points(texts)
    group_bits = np.repeat(group_ids << _GRAM_BITS, lengths)
    is_letter = letters > 0
    hashes = np.zeros(len(letters), np.uint64)
    keys = []
    for n in range(1, min(max_n, len(letters)) + 1):
        n_windows = len(letters) - n + 1
        hashes = mix64(hashes[:n_windows] + letters[n - 1 :])
        if n <= 2:
            is_valid = is_letter[:n_windows] | is_letter[n - 1 :]
        else:
            is_valid = np.logical_and.reduce(
                [is_letter[i : i + n_windows] for i in range(1, n - 1)]
            )
        grams = (hashes >> (64 - _HASH_BITS)).view(np.int64) | n << _HASH_BITS
        keys.append((group_bits[:n_windows] | grams)[is_valid])
    keys = np.sort(np.concatenate(keys))
    starts, counts = runs(keys)
    return keys[starts], counts


def _extract_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Return lowercase code points and padded text lengths.

    Non-letters map to 0, and each text is padded with a 0 on both sides.
    """
    padded = [f" {text} " for text in sanitize_utf8(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points).astype(np.uint64)
    for code_point in np.flatnonzero(lookup).tolist():
        lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    return lookup[code_points], [len(text) for text in padded]
