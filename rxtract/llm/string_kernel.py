"""A gap-weighted subsequence kernel on words, and a support vector machine (SVM) that uses it.

Two words are similar if they share subsequences of three or four characters, each down-weighted for
every character it skips (Lodhi et al., 2002). A word with an inserted character thus stays close to
the original. The SVM is fitted in the span of a set of landmark words (the Nystrom method; Williams
and Seeger, 2001), so its decision function is a weighted sum of kernels with those landmarks.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rxtract.llm.support.arrays import (
    iter_bounded_slices,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
)

ORDERS = (3, 4)
MAX_SKIPPED = 2
DECAY = 0.6
SLOT_BITS = 22

_SLICE_BYTES = 1 << 13
_KERNEL_SLICE_BYTES = 1 << 9
_GAP_BITS = 2
_NEWTON_STEPS = 50
_NEWTON_BLOCKS = 8
# Character offsets of each subsequence pattern, relative to its first character.
_SUBSEQUENCE_OFFSETS = [
    (0, *rest)
    for n in ORDERS
    for rest in combinations(range(1, n + MAX_SKIPPED), n - 1)
]


class SubsequenceFeatures(NamedTuple):
    """Sparse unit-norm feature vectors for a batch of words; their dot products give the kernel."""

    word: np.ndarray
    slot: np.ndarray
    value: np.ndarray


def extract_subsequence_features(words: pa.Array) -> SubsequenceFeatures:
    """Extract hashed subsequence features, padding each word with spaces to mark its boundaries."""
    padded = [f" {word} " for word in words.to_pylist()]
    char_hashes = mix64(np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32))
    hashes_by_position = [
        (mix64(char_hashes + n) >> (64 - SLOT_BITS)).view(np.int64)
        for n in range(max(ORDERS))
    ]
    parent_idx = lengths_to_parent_indices(
        np.array([len(word) for word in padded], np.int64)
    )
    keys = []
    hashes_by_position[0] |= parent_idx << SLOT_BITS
    for offsets in _SUBSEQUENCE_OFFSETS:
        count = max(len(parent_idx) - offsets[-1], 0)
        key = hashes_by_position[0][:count].copy()
        for position, offset in enumerate(offsets[1:], 1):
            key ^= hashes_by_position[position][offset : offset + count]
        num_skipped = offsets[-1] + 1 - len(offsets)
        keys.append(
            key[parent_idx[:count] == parent_idx[offsets[-1] :]] << _GAP_BITS
            | num_skipped
        )

    keys = np.sort(np.concatenate(keys))
    decay = (DECAY ** np.arange(1 << _GAP_BITS))[keys & (1 << _GAP_BITS) - 1]
    keys >>= _GAP_BITS
    run_starts, run_lengths = runs(keys)
    word_idx = keys[run_starts] >> SLOT_BITS
    slots = keys[run_starts] & (1 << SLOT_BITS) - 1
    values = np.bincount(lengths_to_parent_indices(run_lengths), decay)
    return SubsequenceFeatures(
        word_idx,
        slots,
        values / np.sqrt(np.bincount(word_idx, values * values))[word_idx],
    )


def compute_kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Return the similarity, from 0 to 1, of each word to each landmark."""
    landmark_features = extract_subsequence_features(landmarks)
    landmark_features = SubsequenceFeatures(
        *[
            array[np.argsort(landmark_features.slot, kind="stable")]
            for array in landmark_features
        ]
    )
    matrix = np.zeros((len(words), len(landmarks)))
    for rows in iter_bounded_slices(words, _KERNEL_SLICE_BYTES):
        word_idx, slots, values = extract_subsequence_features(words[rows])
        starts = np.searchsorted(landmark_features.slot, slots)
        counts = np.searchsorted(landmark_features.slot, slots, "right") - starts
        match_idx = concat_ranges(starts, counts)
        flat_idx = (
            np.repeat(word_idx, counts) * len(landmarks)
            + landmark_features.word[match_idx]
        )
        products = np.repeat(values, counts) * landmark_features.value[match_idx]
        matrix[rows].flat = np.bincount(flat_idx, products, matrix[rows].size)
    return matrix


@dataclass(frozen=True)
class KernelSvm:
    """An SVM whose margin for a word is ``bias + sum(coefficient * kernel(word, landmark))``."""

    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, words: pa.Array, signs: np.ndarray, costs: np.ndarray, landmarks: pa.Array
    ) -> "KernelSvm":
        """Minimise the squared hinge loss over the words' Nystrom features using Newton's method."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            compute_kernel_matrix(landmarks, landmarks)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        features = np.ones((len(words), whitening.shape[1] + 1))
        for rows in iter_bounded_slices(words, _SLICE_BYTES):
            features[rows, :-1] = (
                compute_kernel_matrix(words[rows], landmarks) @ whitening
            )
        features *= signs[:, None]

        def loss(weights: np.ndarray) -> float:
            return (
                weights @ weights + costs @ np.maximum(1 - features @ weights, 0) ** 2
            )

        weights = np.zeros(features.shape[1])
        for _ in range(_NEWTON_STEPS):
            hessian = np.eye(len(weights))
            rhs = np.zeros(len(weights))
            for block in np.array_split(
                np.flatnonzero(features @ weights < 1), _NEWTON_BLOCKS
            ):
                hessian += features[block].T * costs[block] @ features[block]
                rhs += costs[block] @ features[block]
            step = np.linalg.solve(hessian, rhs) - weights
            if np.abs(step).max() < 1e-6:
                break
            weights = min(
                (weights + step / 2**halvings for halvings in range(8)), key=loss
            )
        return cls(landmarks, whitening @ weights[:-1], weights[-1])

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the margin of each word, at a cost independent of the number of landmarks."""
        margins = np.full(len(words), self.bias)
        for rows in iter_bounded_slices(words, _SLICE_BYTES):
            word_idx, slots, values = extract_subsequence_features(words[rows])
            margins[rows] += np.bincount(
                word_idx, self._slot_weights[slots] * values, len(margins[rows])
            )
        return margins

    @cached_property
    def _slot_weights(self) -> np.ndarray:
        """The weighted sum of the landmarks' feature vectors."""
        word_idx, slots, values = extract_subsequence_features(self.landmarks)
        weights = np.zeros(1 << SLOT_BITS, np.float32)
        np.add.at(weights, slots, self.coefficients[word_idx] * values)
        return weights
