"""Tokenizer loading and per-word encoding for tokenizers whose tokens never span whitespace."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from rxtract.llm.support.arrays import (
    binary_array,
    flatten_bytes,
    get_lengths,
    list_array,
)
from rxtract.llm.support.words import split_words, sanitize_utf8

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Normalizers and pre-tokenizer pattern of lowercasing BPE vocabularies with end-of-word markers.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPECIAL_TOKEN_PATTERN = re.compile(r"<[\w|/]+>", re.ASCII)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as JSON text. Defaults to the end-of-word BPE in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def supports_per_word_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding word by word is known to give the same ids as encoding whole texts."""
    config = json.loads(tokenizer_json)
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        normalizers == NORMALIZERS
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": PIECE_PATTERN}
        and not pre_tokenizers[1]["add_prefix_space"]
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    )


def encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Encode each text by concatenating the token ids of its words."""
    words, text_indices = split_words(_normalise_word_forms(sanitize_utf8(texts)))
    token_ids = encode_words(words)
    token_counts = np.bincount(text_indices, get_lengths(token_ids), len(texts)).astype(
        np.int64
    )
    return list_array(token_ids.flatten(), token_counts)


def _normalise_word_forms(texts: pa.Array) -> pa.Array:
    """Rewrite ``Word,`` as ``word ,`` to get the same token ids from far fewer distinct words."""
    data, offsets = flatten_bytes(texts, b" ")
    data, is_letter = data.copy(), (data | 0x20) - ord("a") < 26
    data[1:-1] |= (
        (data[:-2] == ord(" ")) & is_letter[1:-1] & is_letter[2:]
    ) * np.uint8(0x20)
    punct_indices = 1 + np.flatnonzero(
        is_letter[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    )
    return binary_array(
        np.insert(data, punct_indices, ord(" ")),
        offsets + np.searchsorted(punct_indices, offsets),
    )
