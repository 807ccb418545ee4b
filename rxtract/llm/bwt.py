"""Build the Burrows-Wheeler transform (BWT) and suffix array of many strings, column by column.

This is the construction of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) array
of Cox, Garofalo, Rosone and Sciortino (2016). Going from right to left, each round inserts one
symbol of every string into the collection's BWT. Last-to-first (LF) mapping then gives the order of
the extended suffixes, and range minima over the previous LCP values give the new ones.

The strings are aligned on a common grid, and suffixes are sorted by column, then by their bytes
(as in Durbin, 2014). Each round therefore appends one BWT segment without rewriting any other: the
work is linear, only one column is held in memory, and file I/O is strictly sequential.
"""

import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import numpy as np
from pyarrow import fs

_TERMINATOR = 0


class SuffixArraySegment(NamedTuple):
    """The part of the suffix array whose suffixes start in one column.

    ``strings`` holds their string ids in suffix order. ``common[i]`` is the LCP length of suffixes
    ``i - 1`` and ``i``, which never extends past the end of a string.
    """

    column: int
    strings: np.ndarray
    common: np.ndarray


class StringCollection:
    """Non-empty strings ``data[offsets[i]:offsets[i + 1]]``, starting at ``start_columns[i]``."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, start_columns: np.ndarray
    ):
        codes = np.cumsum(np.bincount(data, minlength=256) > 0)
        self._symbols = codes.astype(np.min_scalar_type(codes[-1]))[data]
        self._firsts = start_columns
        self._ends = start_columns + np.diff(offsets)
        self._origins = offsets[:-1] - start_columns
        self._columns = range(self._ends.max() - 1, start_columns.min() - 1, -1)
        self._length_type = np.min_scalar_type(len(self._columns))

    def write_transform(self, file: BinaryIO) -> None:
        """Write each round's BWT symbols and the resulting LCP values."""
        string_ids = np.zeros(0, np.intp)
        lcp = np.zeros(0, self._length_type)
        for column in self._columns:
            string_ids = self._with_empty_suffixes(string_ids, column)
            bwt = self._symbols.take(self._origins[string_ids] + column, mode="clip")
            bwt[self._firsts[string_ids] > column] = _TERMINATOR
            order = _last_to_first(bwt)
            string_ids = string_ids[order]
            lcp = _extend_lcp(bwt, lcp, order)
            file.write(bwt.tobytes() + lcp.tobytes())

    def read_suffix_array(self, file: BinaryIO) -> Iterator[SuffixArraySegment]:
        """Read the stored BWT and yield segments, recovering each row's string id by LF mapping."""
        string_ids = np.zeros(0, np.intp)
        for column in self._columns:
            string_ids = self._with_empty_suffixes(string_ids, column)
            string_ids = string_ids[
                _last_to_first(_read_array(file, len(string_ids), self._symbols.dtype))
            ]
            yield SuffixArraySegment(
                column,
                string_ids,
                _read_array(file, len(string_ids), self._length_type),
            )

    def _with_empty_suffixes(self, string_ids: np.ndarray, column: int) -> np.ndarray:
        """Prepend the ids of the strings whose last symbol is in this column."""
        return np.concatenate([np.flatnonzero(self._ends == column + 1), string_ids])


def build_suffix_array(
    collection: StringCollection, temp_dir: str
) -> Iterator[SuffixArraySegment]:
    """Yield segments from right to left, using a temporary file in ``temp_dir`` (a path or URI)."""
    uri = quote(temp_dir if ":/" in temp_dir else f"file://{temp_dir}", safe=":/@")
    filesystem, temp_dir = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    filesystem.create_dir(temp_dir)
    path = f"{temp_dir}/{uuid.uuid4().hex}"
    with filesystem.open_output_stream(path) as file:
        collection.write_transform(file)
    with filesystem.open_input_stream(path) as file:
        yield from collection.read_suffix_array(file)
    filesystem.delete_file(path)


def _last_to_first(bwt: np.ndarray) -> np.ndarray:
    """Return non-terminator row indices in suffix order after prepending each row's BWT symbol."""
    return np.argsort(bwt, kind="stable")[np.count_nonzero(bwt == _TERMINATOR) :]


def _extend_lcp(bwt: np.ndarray, lcp: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Compute the LCP array of the extended suffixes.

    Adjacent suffixes with the same first symbol get 1 plus the minimum LCP between their previous
    rows. All others get 0.
    """
    padded_lcp = np.zeros(len(bwt) + 1, lcp.dtype)
    padded_lcp[len(bwt) - len(lcp) : -1] = lcp
    new_lcp = np.zeros(len(order), lcp.dtype)
    symbols = bwt[order]
    new_lcp[1:] = (np.minimum.reduceat(padded_lcp, order + 1)[:-1] + 1) * (
        symbols[1:] == symbols[:-1]
    )
    return new_lcp


def _read_array(file: BinaryIO, count: int, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(file.read(count * dtype.itemsize), dtype, count)
