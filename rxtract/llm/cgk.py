"""Fuzzy matching of benchmark items in text, using CGK embeddings and bit-sampling LSH.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string. Each
step emits the current symbol, and a random bit indexed by step and symbol decides whether to
advance. Walks over similar strings resynchronise after each edit, so a small edit distance becomes
a small Hamming distance. Each hash table samples a few coordinates of one walk, and more walks and
tables are added until the target recall is reached (Zhang and Zhang, 2017).

Items are indexed at every word start, so they can be found even if their beginning was edited.
Every key also includes a hash of the window's prefix, its *head*. A text window whose head is not
in the index cannot collide, so it is filtered out before embedding.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxtract.llm.support.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from rxtract.llm.support.words import sanitize_utf8

_log = logging.getLogger(__name__)

HEAD_BYTES = 10
# An item's window is rounded down to one of these sizes; longer items get overlapping windows.
WINDOW_SIZES = np.array([16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512])
MAX_WALKS = 32

_TABLES_PER_WALK = 4
_SAMPLES_PER_TABLE = 4
_RECALL_TRIALS = 400
_TRIAL_BYTES = 2_048
_WINDOWS_PER_BATCH = 1 << 14
_FILTER_BITS = 22
_SPACE = ord(" ")
_NORMALISATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)], np.uint8
)


class Texts(NamedTuple):
    """Normalised texts packed into one byte array. Each non-empty text ends with a space."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Texts":
        """Lowercase the texts and collapse runs of ASCII whitespace and punctuation to a space."""
        data, offsets = flatten_bytes(pc.utf8_lower(sanitize_utf8(texts)), b" ")
        data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
        keep_mask = data != _SPACE
        keep_mask[1:] |= data[:-1] != _SPACE
        return cls(
            data[keep_mask],
            offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
        )

    def text(self, index: int) -> bytes:
        """Return the text at ``index`` without its trailing space."""
        return self.data[self.offsets[index] : self.offsets[index + 1]][:-1].tobytes()

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def word_starts(self) -> np.ndarray:
        """Return the byte offset of each word start.

        Characters of three or more bytes count as words, to support scripts without spaces.
        """
        is_word_start = self.data >= 0xE0
        is_word_start[:1] = True
        is_word_start[1:] |= self.data[:-1] == _SPACE
        return np.flatnonzero(is_word_start)

    def heads(self, starts: np.ndarray) -> np.ndarray:
        """Hash the first ``HEAD_BYTES`` bytes at each start offset."""
        padded = np.append(self.data, np.zeros(16, np.uint8))
        uint64_view = np.ndarray(len(self.data) + 8, "<u8", padded, strides=(1,))
        return mix64(
            uint64_view[starts] * np.uint64(0x9E3779B1)
            + uint64_view[starts + HEAD_BYTES - 8]
        )


class _Windows(NamedTuple):
    """Text windows sorted by descending size."""

    starts: np.ndarray
    sizes: np.ndarray
    heads: np.ndarray


class CgkEmbedding:
    """A CGK embedding and the coordinates that its hash tables sample for each window size."""

    def __init__(self, rng: np.random.Generator):
        # A walk needs two steps per symbol on average; later coordinates are mostly padding.
        self._coins = rng.integers(0, 2, (2 * WINDOW_SIZES[-1], 256), np.uint8)
        shape = (_TABLES_PER_WALK, _SAMPLES_PER_TABLE)
        self._sampled_at = [[] for _ in self._coins]
        for size in WINDOW_SIZES.tolist():
            # Use stratified sampling, since adjacent coordinates often repeat a symbol.
            fractions = (
                np.arange(_SAMPLES_PER_TABLE) + rng.random(shape)
            ) / _SAMPLES_PER_TABLE
            steps = (2 * (HEAD_BYTES + fractions * (size - HEAD_BYTES))).astype(int)
            for (table, sample), step in np.ndenumerate(steps):
                self._sampled_at[step].append((size, table, sample))
        self._salts = rng.integers(0, 1 << 63, (_TABLES_PER_WALK, 1), np.uint64)

    def embedding(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator:
        """Yield the symbols and positions of the active windows, largest first, at each step."""
        positions = starts.copy()
        active_counts = np.searchsorted(
            -2 * sizes, -np.arange(2 * sizes.max(initial=0))
        )
        for advance_bits, count in zip(
            self._coins, active_counts.tolist(), strict=False
        ):
            positions = positions[:count]
            symbols = data.take(positions, mode="clip")
            yield symbols, positions
            positions += advance_bits.take(symbols, mode="clip")

    def keys(self, data: np.ndarray, windows: _Windows) -> np.ndarray:
        """Compute each window's LSH key in each table, zero-padding past the end of the window."""
        starts, sizes, heads = windows
        slices_by_size = {
            int(sizes[i]): slice(i, i + n) for i, n in zip(*runs(sizes), strict=True)
        }
        sampled = np.zeros((_TABLES_PER_WALK, len(starts), 8), np.uint8)
        for step, (symbols, positions) in enumerate(
            self.embedding(data, starts, sizes)
        ):
            for size, table, sample in self._sampled_at[step]:
                if size_slice := slices_by_size.get(size):
                    in_bounds = positions[size_slice] < starts[size_slice] + size
                    sampled[table, size_slice, sample] = symbols[size_slice] * in_bounds
        return (
            mix64(sampled.view(np.uint64)[..., 0] + self._salts)
            + heads
            + sizes.astype(np.uint64)
        )


class ItemIndex:
    """An LSH index over item windows, with enough embeddings to reach a target recall.

    ``recall`` is measured on copies of the items with random edits at the full ``edit_rate``.
    Recall is higher for items with fewer edits, and unedited items are always found.
    """

    def __init__(
        self, items: Texts, edit_rate: float, target_recall: float, seed: int = 0
    ):
        self.items = items
        starts = items.word_starts()
        remaining_bytes = items.offsets[items.owner(starts) + 1] - 1 - starts
        level = np.searchsorted(WINDOW_SIZES, remaining_bytes, "right") - 1
        order = np.argsort(-level, kind="stable")[: np.count_nonzero(level >= 0)]
        starts, level = starts[order], level[order]
        self._windows = _Windows(starts, WINDOW_SIZES[level], items.heads(starts))
        self._levels_of_head = np.zeros(1 << _FILTER_BITS, np.uint16)
        level_bits = (1 << level).astype(np.uint16)
        np.bitwise_or.at(
            self._levels_of_head, _get_filter_slots(self._windows.heads), level_bits
        )

        rng = np.random.default_rng(seed)
        sampled_items = rng.choice(
            np.unique(items.owner(starts)), _RECALL_TRIALS * bool(len(starts))
        )
        trials = _apply_random_edits(
            [items.text(i)[-_TRIAL_BYTES:] for i in sampled_items], edit_rate, rng
        )
        self.walks: list[CgkEmbedding] = []
        self.recall = 0.0
        while not self.walks or (
            self.recall < target_recall and len(self.walks) < MAX_WALKS
        ):
            self._add_walks([CgkEmbedding(rng) for _ in range(max(len(self.walks), 1))])
            trial_idx, item_idx, _ = self.candidates(trials)
            n_missed = len(sampled_items) - len(
                np.unique(trial_idx[item_idx == sampled_items[trial_idx]])
            )
            self.recall = 1 - n_missed / _RECALL_TRIALS
        if self.recall < target_recall:
            _log.warning(
                "recall at the full edit rate is %.2f, below the target", self.recall
            )

    def candidates(self, texts: Texts) -> np.ndarray:
        """Return sorted, deduplicated candidate matches as the columns of a 3 x N array.

        The rows hold the text index, the item index and the item's estimated offset in the text.
        """
        windows = self._windows_with_known_heads(texts)
        results = [np.zeros((3, 0), np.int64)]
        for offset in range(0, len(windows.starts), _WINDOWS_PER_BATCH):
            batch = _Windows(
                *[values[offset : offset + _WINDOWS_PER_BATCH] for values in windows]
            )
            collisions = [self._collisions(walk, texts, batch) for walk in self.walks]
            pairs = np.unique(np.concatenate(collisions))
            start = batch.starts[pairs >> 32]
            item_start = self._windows.starts[pairs & 0xFFFFFFFF]
            text_idx = texts.owner(start)
            item_idx = self.items.owner(item_start)
            match_starts = (
                start
                - texts.offsets[text_idx]
                - (item_start - self.items.offsets[item_idx])
            )
            results.append(
                _distinct_columns(np.stack([text_idx, item_idx, match_starts]))
            )
        return _distinct_columns(np.hstack(results))

    def _add_walks(self, walks: list[CgkEmbedding]) -> None:
        self.walks += walks
        keys = np.concatenate(
            [walk.keys(self.items.data, self._windows) for walk in self.walks]
        )
        order = np.argsort(keys.ravel())
        self._keys = keys.ravel()[order]
        self._window_of_key = (order % max(keys.shape[1], 1)).astype(np.int32)
        self._has_key = np.zeros(1 << _FILTER_BITS, bool)
        self._has_key[_get_filter_slots(self._keys)] = True

    def _windows_with_known_heads(self, texts: Texts) -> _Windows:
        starts = texts.word_starts()
        heads = texts.heads(starts)
        level_masks = self._levels_of_head[_get_filter_slots(heads)]
        hits = np.flatnonzero(level_masks)
        level, window_idx = np.nonzero(
            level_masks[hits] >> np.arange(len(WINDOW_SIZES))[:, None] & 1
        )
        window_idx = hits[window_idx[::-1]]
        return _Windows(
            starts[window_idx], WINDOW_SIZES[level[::-1]], heads[window_idx]
        )

    def _collisions(
        self, walk: CgkEmbedding, texts: Texts, windows: _Windows
    ) -> np.ndarray:
        """Return colliding window index pairs, packed as ``text_window << 32 | item_window``."""
        keys = walk.keys(texts.data, windows)
        table_idx, window_idx = np.nonzero(self._has_key[_get_filter_slots(keys)])
        low = np.searchsorted(self._keys, keys[table_idx, window_idx])
        counts = np.searchsorted(self._keys, keys[table_idx, window_idx], "right") - low
        return (
            np.repeat(window_idx, counts) << 32
            | self._window_of_key[concat_ranges(low, counts)]
        )


def substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Uses the bit-parallel algorithm of Myers (1999).
    """
    if pattern in text:
        return 0
    byte_masks = [0] * 256
    for position, byte in enumerate(pattern):
        byte_masks[byte] |= 1 << position
    mask = (1 << len(pattern)) - 1
    top_bit = len(pattern) - 1
    v_pos, v_neg = mask, 0
    min_distance = distance = len(pattern)
    for byte in text:
        match_bits = byte_masks[byte] | v_neg
        diag_zero = ((match_bits & v_pos) + v_pos ^ v_pos) | match_bits
        h_pos = (v_neg | ~(diag_zero | v_pos)) & mask
        h_neg = v_pos & diag_zero
        distance += (h_pos >> top_bit) - (h_neg >> top_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & mask
        v_neg = h_pos << 1 & diag_zero & mask
    return min_distance


def _get_filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)


def _distinct_columns(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix[:, np.lexsort(matrix[::-1])]
    return matrix[:, runs(*matrix)[0]]


def _apply_random_edits(
    texts: list[bytes], edit_rate: float, rng: np.random.Generator
) -> Texts:
    """Apply random insertions, deletions and substitutions to each text at ``edit_rate``."""
    edited = []
    for text in texts:
        parts = [bytes([byte]) for byte in text]
        n_edits = int(edit_rate * len(text))
        for position in rng.choice(len(text), n_edits, replace=False):
            random_byte = bytes([text[rng.integers(len(text))]])
            parts[position] = (random_byte + parts[position], b"", random_byte)[
                rng.integers(3)
            ]
        edited.append(b"".join(parts) + b" ")
    return Texts(
        np.frombuffer(b"".join(edited), np.uint8),
        lengths_to_offsets([len(t) for t in edited]),
    )
