"""Word splitting, n-gram hashing and per-word caching for batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rxtract.llm.support.arrays import get_lengths, mix64, lengths_to_parent_indices


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return all words in order, with each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    text_indices = lengths_to_parent_indices(get_lengths(word_lists))
    is_nonempty = get_lengths(words) > 0
    return words.filter(is_nonempty), text_indices[is_nonempty]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    return distinct_hashes[encoded.indices.to_numpy()]


def hash_ngrams(
    word_hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every word n-gram that lies within a single text."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for shift in range(n):
        ngram_hashes = mix64(ngram_hashes + word_hashes[shift : shift + count])
    in_same_text = text_indices[:count] == text_indices[n - 1 :]
    return ngram_hashes[in_same_text], text_indices[:count][in_same_text]


class WordCache:
    """Memoizes a vectorized function so that it runs once per distinct word.

    Results for the first ``capacity`` short words are cached across batches. Frequent words tend to
    appear early, so this covers most of a corpus in bounded memory.
    """

    _MAX_WORD_BYTES = 32

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 800_000
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing only the cache misses."""
        encoded = words.dictionary_encode()
        result_indices = np.full(len(encoded.dictionary), -1)
        # This argument order builds the hash table over the batch, which is the smaller side.
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        result_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(result_indices < 0)
        result_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = encoded.dictionary.take(cache_misses)
        new_results = self._compute(new_words)
        results = pa.concat_arrays([self._results, new_results]).take(result_indices)
        self._remember(new_words, new_results)
        return results.take(encoded.indices)

    def _remember(self, words: pa.Array, results: pa.Array) -> None:
        remaining_capacity = self._capacity - len(self._words)
        cacheable_indices = np.flatnonzero(get_lengths(words) <= self._MAX_WORD_BYTES)[
            :remaining_capacity
        ]
        if len(cacheable_indices):
            self._words = pa.concat_arrays([self._words, words.take(cacheable_indices)])
            self._results = pa.concat_arrays(
                [self._results, results.take(cacheable_indices)]
            )
