"""Text quality scoring using logistic regression on hashed word n-grams.

The weights are learned by FTRL-Proximal (McMahan et al., 2013), whose per-coordinate learning rates
suit rare features and whose L1 term leaves most weights at zero. Scoring is one sparse dot product
per text, without a shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rxtract.llm.support.arrays import (
    binary_array,
    iter_bounded_slices,
    flatten_bytes,
    runs,
    sigmoid,
)
from rxtract.llm.support.columns import apply_batched_udf
from rxtract.llm.support.labels import sample_labelled_documents
from rxtract.llm.support.words import hash_ngrams, hash_words

_SLICE_BYTES = 1 << 20
_MIN_UPDATES = 5_000
_BIAS_SLOT = 0
_REPEAT_MARKER = 0

_SPACE, _LETTER, _SYMBOL = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _LETTER if byte.isalnum() or not byte.isascii() else _SYMBOL
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)


class SparseFeatures(NamedTuple):
    """Non-zero features for a batch of texts in coordinate (COO) format, sorted by text index."""

    text: np.ndarray
    slot: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash slot; the slot count is a power of two."""

    weights: np.ndarray
    max_n: int

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text; null or empty text uses only the bias."""
        return apply_batched_udf(
            self.score_batch, "double", text, slice_size=_SLICE_BYTES
        )

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`score` for an Arrow array."""
        text_idx, slots, values = extract_ngram_features(
            texts, len(self.weights), self.max_n
        )
        return pa.array(
            sigmoid(np.bincount(text_idx, self.weights[slots] * values, len(texts)))
        )


@dataclass
class FtrlOptimizer:
    """Follow-the-regularised-leader (FTRL) optimiser state, using the paper's notation."""

    slots: int
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.05
    l2: float = 0.01

    def __post_init__(self) -> None:
        self._z, self._n = np.zeros(self.slots), np.zeros(self.slots)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        z, n = self._z[slots], self._n[slots]
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the state with one training example, whose slots must be distinct."""
        weights, n = self.weights(slots), self._n[slots]
        gradient = (sigmoid((weights * values).sum()) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        self._z[slots] += gradient - sigma * weights
        self._n[slots] = n + gradient**2


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    max_bytes: int = 32 << 20,
    hash_bits: int = 20,
    max_n: int = 2,
    epochs: int = 3,
) -> QualityModel:
    """Fit a quality model on ``docs(doc_id, text)`` and ``labels(doc_id, label)``.

    Training uses a uniform sample of at most ``max_documents`` labelled documents and ``max_bytes``
    of text; small samples get more than ``epochs`` passes. Null ids and labels are ignored,
    conflicting labels resolve to 1, and duplicate rows count once. Other columns are ignored. If
    there are no labels, as with empty tables, every text scores 0.5.
    """
    texts, targets = sample_labelled_documents(docs, labels, max_documents, max_bytes)
    optimizer = FtrlOptimizer(1 << hash_bits)
    examples = []
    for rows in iter_bounded_slices(texts, _SLICE_BYTES):
        text_idx, slots, values = extract_ngram_features(
            texts[rows], optimizer.slots, max_n
        )
        split_points = runs(text_idx)[0][1:]
        examples += zip(
            np.split(slots, split_points),
            np.split(values, split_points),
            targets[rows],
            strict=True,
        )
    for _ in range(max(epochs, _MIN_UPDATES // max(len(examples), 1))):
        for example in examples:
            optimizer.update(*example)
    return QualityModel(optimizer.weights().astype(np.float32), max_n)


def extract_ngram_features(
    texts: pa.Array, num_slots: int, max_n: int
) -> SparseFeatures:
    """Extract bias and hashed n-gram features for each text, treating runs of symbols as words.

    A word equal to the one two positions earlier is replaced with ``_REPEAT_MARKER``, so repetition
    yields the same features regardless of the word. Each value is the square root of the n-gram's
    relative frequency, which gives texts of any length unit norm.
    """
    data, offsets = flatten_bytes(texts, b" ")
    byte_classes = _BYTE_CLASSES[data]
    starts, _ = runs(byte_classes)
    is_word = byte_classes[starts] != _SPACE
    hashes = hash_words(
        binary_array(data, np.append(starts, len(data))).filter(is_word)
    )
    parent_idx = np.searchsorted(offsets, starts[is_word], "right") - 1
    hashes[2:][
        (hashes[2:] == hashes[:-2]) & (parent_idx[2:] == parent_idx[:-2])
    ] = _REPEAT_MARKER

    keys = [np.arange(len(texts)) * num_slots + _BIAS_SLOT]
    for n in range(1, max_n + 1):
        ngram_hashes, text_idx = hash_ngrams(hashes, parent_idx, n)
        keys.append(
            text_idx * num_slots + 1 + (ngram_hashes % (num_slots - 1)).view(np.int64)
        )
    keys = np.sort(np.concatenate(keys))
    run_starts, counts = runs(keys)
    text_idx, slots = np.divmod(keys[run_starts], num_slots)
    values = np.sqrt(counts / np.bincount(text_idx, counts)[text_idx])
    values[slots == _BIAS_SLOT] = 1
    return SparseFeatures(text_idx, slots.astype(np.int32), values.astype(np.float32))
