"""Vectorized byte-pair encoding (BPE) and decoding.

The symbols of all uncached words in a batch are stored in one flat array. Each round looks up the
rank of adjacent pairs by binary search over the sorted pair keys, and merges the lowest-ranked pair
of every word at once. Encoding and decoding are column expressions, so neither needs a shuffle.
"""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from tokenizers import Tokenizer

from rxtract.llm.support.arrays import (
    flatten_bytes,
    get_lengths,
    list_array,
    lengths_to_parent_indices,
    lookup_sorted,
    runs,
)
from rxtract.llm.support.columns import apply_batched_udf
from rxtract.llm.support.vocabulary import (
    PIECE_PATTERN,
    encode_by_word,
    read_tokenizer,
    supports_per_word_encoding,
)
from rxtract.llm.support.words import WordCache

_SLICE_BYTES = 2 << 20
_SLICE_IDS = 1 << 17

# Printable Latin characters, which are already composed and stable across Unicode versions.
_LATIN_WORD_PATTERN = r"^[!-~\x{A1}-\x{17F}]+$"


class BytePairCodec:
    """A lowercasing BPE codec with an end-of-word suffix, loaded from a ``tokenizers`` JSON file.

    Ids and decoded text match the ``tokenizers`` library without added special tokens, truncation
    or padding. Other tokenizer types raise ``ValueError``. Rows are processed independently, so
    duplicate rows get identical results, empty input stays empty, and other columns are ignored.
    If a pair occurs more than once in a word, the leftmost occurrence is merged first.
    """

    def __init__(self, path: str | None = None):
        tokenizer_json = read_tokenizer(path)
        config = json.loads(tokenizer_json)
        model = config["model"]
        if not supports_per_word_encoding(tokenizer_json) or not model.get(
            "end_of_word_suffix"
        ):
            raise ValueError("the tokenizer is not a lower-casing BPE with word ends")
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | special_tokens).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._special_names = pa.array(list(special_tokens), pa.string())
        self._special_ids = pa.array(
            [[n] for n in special_tokens.values()], pa.list_(pa.int32())
        )
        self._splitter = _PreTokenizer(config)
        self._merges = MergeTable(
            model["vocab"], model["merges"], model["end_of_word_suffix"]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or blank text yields an empty array."""
        return apply_batched_udf(
            self.encode_batch, "array<int>", text, slice_size=_SLICE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated tokens. Null and unknown ids are skipped."""
        return apply_batched_udf(
            self.decode_batch, "string", ids, slice_size=_SLICE_IDS
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts. See :meth:`encode`."""
        return encode_by_word(texts, self._word_ids)

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """Decode an Arrow array of id lists. See :meth:`decode`."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._names.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._names)))
        )
        is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
        counts = np.bincount(
            lengths_to_parent_indices(get_lengths(ids))[is_known], minlength=len(ids)
        )
        return pc.binary_join(list_array(tokens.drop_null(), counts), " ")

    @cached_property
    def _word_ids(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        pieces = self._splitter.split(words)
        encoded = pieces.flatten().dictionary_encode()
        merged = self._merges.apply(encoded.dictionary)
        special_idx = (
            pc.index_in(encoded.dictionary, self._special_names)
            .fill_null(-1)
            .to_numpy()
        )
        lookup_idx = np.where(
            special_idx < 0, np.arange(len(merged)), len(merged) + special_idx
        )
        ids = pa.concat_arrays([merged, self._special_ids]).take(
            lookup_idx[encoded.indices.to_numpy()]
        )
        counts = np.bincount(
            lengths_to_parent_indices(get_lengths(pieces)), get_lengths(ids), len(words)
        )
        return list_array(ids.flatten(), counts.astype(np.int64))


class MergeTable:
    """BPE merge rules stored as sorted pair keys, each with its rank and merged token id."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        end_of_word_suffix: str,
    ):
        alphabet = _build_byte_alphabet()
        self._inner = np.array([vocabulary[char] for char in alphabet])
        self._final = np.array(
            [vocabulary[char + end_of_word_suffix] for char in alphabet]
        )
        keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._outcome = np.array([vocabulary[left + right] for left, right in merges])
        self._no_merge = len(merges)
        self._keys, self._rank = np.sort(keys), np.append(
            np.argsort(keys), self._no_merge
        )

    def apply(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-empty piece.

        A piece is removed from the flat array once no more merges apply to it.
        """
        data, offsets = flatten_bytes(pieces)
        piece_idx = lengths_to_parent_indices(np.diff(offsets))
        symbols = self._inner[data]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._final[data[last_idx]]
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, piece_idx)
        done_symbols = [symbols[:0]]
        done_piece_idx = [piece_idx[:0]]
        while len(symbols):
            starts, lengths = runs(piece_idx)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks < self._no_merge
            done_symbols.append(symbols[~is_active])
            done_piece_idx.append(piece_idx[~is_active])

            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left] = self._outcome[ranks[left]]
            is_active[left + 1], ranks[left] = False, -1
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            piece_idx = piece_idx[active_idx]
            ranks = ranks[active_idx]
            merged_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
            ranks[stale_idx] = self._ranks_at(stale_idx, symbols, piece_idx)

        piece_idx = np.concatenate(done_piece_idx)
        ids = np.concatenate(done_symbols)[np.argsort(piece_idx, kind="stable")]
        return list_array(
            ids.astype(np.int32), np.bincount(piece_idx, minlength=len(pieces))
        )

    def _ranks_at(
        self, left: np.ndarray, symbols: np.ndarray, piece_idx: np.ndarray
    ) -> np.ndarray:
        right = np.minimum(left + 1, len(symbols) - 1)
        ranks = self._rank[
            lookup_sorted(self._keys, symbols[left] << 32 | symbols[right])
        ]
        return np.where(
            (left < right) & (piece_idx[left] == piece_idx[right]),
            ranks,
            self._no_merge,
        )


class _PreTokenizer:
    """Normalizes words and splits them into special tokens and pieces for BPE merging.

    Results for non-Latin words depend on the Unicode version, so those words go through the
    tokenizer file's own normalizer and pre-tokenizer.
    """

    def __init__(self, config: dict):
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._steps = Tokenizer.from_str(json.dumps(config | {"model": empty_model}))
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens[::-1])) or '$.'})"
        )
        self._piece = regex.compile(PIECE_PATTERN)

    def split(self, words: pa.Array) -> pa.ListArray:
        """Split each word into pieces."""
        latin_mask = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
        fast_path_mask = pc.and_not(
            latin_mask, pc.match_substring_regex(words, self._special.pattern)
        )
        pieces = [
            self._split_latin(word.lower()) if use_fast_path else self._split_any(word)
            for word, use_fast_path in zip(
                words.to_pylist(), fast_path_mask.to_pylist(), strict=True
            )
        ]
        return pa.array(pieces, pa.list_(pa.string()))

    def _split_latin(self, word: str) -> list[str]:
        return [word] if word.isalpha() else self._piece.findall(word)

    def _split_any(self, word: str) -> list[str]:
        pieces = []
        for index, part in enumerate(self._special.split(word)):
            if index % 2:
                pieces.append(part)
            else:
                part = self._steps.normalizer.normalize_str(part)
                spans = self._steps.pre_tokenizer.pre_tokenize_str(part)
                pieces.extend(part[start:end] for _, (start, end) in spans)
        return pieces


def _drop_overlapping_pairs(left: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    indices = np.arange(len(left))
    starts, lengths = runs(left - indices)
    return left[(indices - np.repeat(starts, lengths)) % 2 == 0]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its own character if printable, else to the next unused one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]
