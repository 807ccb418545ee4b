"""Split a corpus into short pieces so that identical windows fall in pieces with the same anchor.

A window is ``width`` consecutive bytes of a text. Its *anchor* (minimizer) is the substring of
about a third of that width with the lowest hash, with ties going to the leftmost (minimum substring
partitioning; Li et al., 2013). Consecutive windows with the same anchor form a *piece*, which is
shorter than two windows. Every window belongs to exactly one piece, so each anchor's pieces can be
indexed independently.

Most anchors occur once, so their pieces cannot contain a duplicate window. Only hashes and
positions are shuffled to find the repeated anchors.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from rxtract.llm.support.arrays import (
    iter_bounded_slices,
    rank_and_count_by_key,
    flatten_bytes,
    merge_spans,
    mix64,
    concat_ranges,
    runs,
)
from rxtract.llm.support.columns import map_batches
from rxtract.llm.support.parcels import (
    HashShuffle,
    RecordLayout,
    Records,
    estimate_bucket_count,
    select,
)

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
COPY_MARKER = -1

_MAX_INDEXED_COPIES = 64
_MAX_INDEXED_COPIES_PER_CHUNK = 3
_WINDOWS_PER_BATCH = 1 << 16
_PIECE_LAYOUT = RecordLayout(
    route=np.uint64,
    content=np.uint64,
    doc=np.int64,
    variant=np.int64,
    start=np.int32,
    size=np.int32,
    lead=np.int16,
    shared=np.bool_,
)
_POSITION_COLUMNS = ["doc", "variant", "start"]
_SCHEMA = "doc bigint, variant bigint, start int, size int, lead smallint"


def anchor_width(width: int) -> int:
    """Return the largest power of two that is at most a third of the window width (minimum 1)."""
    return 1 << max(width // 3, 1).bit_length() - 1


def find_candidate_pieces(
    texts: DataFrame, width: int, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the pieces of ``texts(doc, variant, text)`` whose anchor occurs more than once.

    Each row has ``doc``, ``variant``, ``start``, ``size`` and ``lead``, the number of bytes before
    the anchor. For heavily duplicated pieces, only the earliest copies need to be indexed. The
    rest, identified by two 64-bit hashes, have ``lead`` set to ``COPY_MARKER`` and may be merged.
    """
    shuffle = HashShuffle(
        _PIECE_LAYOUT, "route", estimate_bucket_count(texts, BUCKET_BYTES)
    )

    def emit_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_bounded_slices(batch["text"], chunk_bytes):
                for records in _build_piece_records(batch[rows], width, chunk_bytes):
                    yield from shuffle.send(records).to_batches()

    parcels = map_batches(
        texts.sortWithinPartitions("doc", "variant"), emit_pieces, _PIECE_LAYOUT.schema
    )
    return shuffle.receive(parcels, _find_bucket_candidates, _SCHEMA)


def _build_piece_records(
    chunk: pa.RecordBatch, width: int, chunk_bytes: int
) -> Iterator[Records]:
    """Yield piece records for sorted texts, keyed so that no anchor or passage is a hot key.

    Only the first piece with a given anchor is partitioned by that anchor. Later ones are already
    known to be shared and are partitioned by content, with only a few copies emitted per chunk.
    """
    chunk = chunk.take(runs(chunk["doc"].to_numpy(), chunk["variant"].to_numpy())[0])
    data, offsets = flatten_bytes(chunk["text"])

    def locate_spans(starts: np.ndarray, ends: np.ndarray) -> Records:
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        keys = {name: chunk[name].to_numpy()[text_idx] for name in ("doc", "variant")}
        return keys | {"start": starts - offsets[text_idx], "size": ends - starts}

    num_windows = len(data) - width + 1
    for range_start in range(0, num_windows, chunk_bytes):
        starts, ends, anchors = _split_into_pieces(
            data,
            offsets,
            width,
            range_start,
            min(range_start + chunk_bytes, num_windows),
        )
        content_hashes = _hash_spans(data, starts, ends)
        anchor_hashes = _hash_spans(data, anchors, anchors + anchor_width(width))
        (ranks, counts), piece_hashes = (
            rank_and_count_by_key(anchor_hashes),
            mix64(anchor_hashes) + content_hashes,
        )
        pieces = locate_spans(starts, ends) | {
            "route": np.where(ranks == 0, anchor_hashes, piece_hashes),
            "content": content_hashes,
            "lead": anchors - starts,
            "shared": counts > 1,
        }
        is_excess = (
            rank_and_count_by_key(piece_hashes)[0] >= _MAX_INDEXED_COPIES_PER_CHUNK
        )
        yield select(pieces, ~is_excess)

        # Shorten each span by one byte so that spans are not merged across text boundaries.
        starts, ends = merge_spans(starts[is_excess], ends[is_excess] - 1)
        copies = locate_spans(starts, ends + 1)
        salt = mix64(copies["variant"] + copies["start"])
        lead = np.full(len(starts), COPY_MARKER)
        yield copies | {
            "route": salt,
            "content": salt,
            "lead": lead,
            "shared": lead < 0,
        }


def _split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, width: int, range_start: int, range_stop: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end and anchor positions of the pieces whose windows start in the range."""
    anchors = np.concatenate(
        [
            pos
            + _find_anchor_positions(
                data[pos : min(pos + _WINDOWS_PER_BATCH, range_stop) + width - 1], width
            )
            for pos in range(range_start, range_stop, _WINDOWS_PER_BATCH)
        ]
    )
    boundaries = np.concatenate(
        [range_start + runs(anchors)[0], offsets, offsets - width + 1]
    )
    boundaries = np.sort(
        boundaries[(boundaries >= range_start) & (boundaries < range_stop)]
    )
    starts = boundaries[runs(boundaries)[0]]
    ends = np.append(starts[1:], range_stop) + width - 1
    in_bounds = ends <= offsets[np.searchsorted(offsets, starts, "right")]
    return (
        starts[in_bounds],
        ends[in_bounds],
        anchors[starts[in_bounds] - range_start].astype(np.int64),
    )


def _find_anchor_positions(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's anchor position, computing hashes and sliding minima by doubling."""
    hashes, span = data.astype(np.uint32), 1
    while span < anchor_width(width):
        hashes = hashes[:-span] * np.uint32(0x9E3779B1 + 2 * span) + hashes[span:]
        hashes ^= hashes >> 15
        span *= 2
    minima = np.empty((len(hashes), 2), "<u4")
    minima[:, 0], minima[:, 1] = np.arange(len(hashes)), hashes * np.uint32(0x85EBCA6B)
    minima = minima.view("<i8").ravel()
    covered = 1
    num_candidates = width - span + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = map(data.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts))


def _find_bucket_candidates(parcels: pa.Table) -> pa.Table:
    """Return the shared pieces in one bucket, flagging excess copies with ``COPY_MARKER``."""
    pieces = _PIECE_LAYOUT.unpack(parcels)
    order = np.argsort(pieces["route"])
    _, key_counts = runs(pieces["route"][order])
    pieces = select(
        pieces, order[(np.repeat(key_counts, key_counts) > 1) | pieces["shared"][order]]
    )
    keys = ["route", "content", *_POSITION_COLUMNS, "size"]
    pieces = select(pieces, np.lexsort([pieces[key] for key in reversed(keys)]))
    pieces = select(pieces, runs(*[pieces[key] for key in keys])[0])
    run_starts, copy_counts = runs(pieces["route"], pieces["content"])
    pieces["lead"][
        concat_ranges(0 * run_starts, copy_counts) >= _MAX_INDEXED_COPIES
    ] = COPY_MARKER
    return pa.table(pieces).select([*_POSITION_COLUMNS, "size", "lead"])
