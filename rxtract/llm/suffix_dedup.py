"""Exact substring deduplication of a corpus using suffix arrays.

The corpus is split into short pieces, such that equal windows fall in pieces with the same anchor
(:mod:`rxtract.llm.pieces`). Pieces are hash-partitioned by anchor into collections of bounded size.
Within each collection, the pieces are aligned at their anchors and a suffix array with longest
common prefix (LCP) lengths is built column by column (:mod:`rxtract.llm.bwt`). Suffixes that share
a whole window are adjacent in that array, and all but the earliest are duplicates.

Two steps mitigate skew from very frequent passages, and neither drops a window. Of many identical
pieces, only the earliest is indexed, since every window of a later copy is a duplicate. An anchor
with too many distinct pieces is widened until they split into small groups.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from rxtract.llm.bwt import StringCollection, build_suffix_array
from rxtract.llm.pieces import (
    CHUNK_BYTES,
    COPY_MARKER,
    anchor_width,
    find_candidate_pieces,
)
from rxtract.llm.support.arrays import (
    binary_array,
    iter_bounded_slices,
    flatten_bytes,
    get_lengths,
    list_array,
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    struct_array,
)
from rxtract.llm.support.columns import apply_batched_udf, document_key, map_batches
from rxtract.llm.support.parcels import early_shuffle_cleanup
from rxtract.relational.joins import join_lookup
from rxtract.relational.rows import union_all
from rxtract.sources.storage import Scratch, materialize

PIECES_PER_COLLECTION = 8_192
MAX_WIDTH = 10_000

_KEY_COLUMNS = ["doc", "variant"]
_POSITION_COLUMNS = [*_KEY_COLUMNS, "start"]
_SPAN_SCHEMA = "doc bigint, variant bigint, start bigint, size bigint"
_REMOVAL_SCHEMA = "kept binary, removed array<struct<start: bigint, end: bigint>>"
_SLICE_BYTES = 4 << 20
_PIECES_PER_BATCH = 1 << 14
_COLLECTIONS_PER_TASK = 16


def remove_duplicate_substrings(
    docs: DataFrame,
    width: int = 100,
    *,
    collection_pieces: int = PIECES_PER_COLLECTION,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every ``width``-byte window of ``text`` that also occurs earlier in the corpus.

    Earlier means in a smaller ``doc_id`` or at a lower offset in the same text. Matches may overlap,
    never cross documents, and are computed on the UTF-8 bytes of the full input texts. Returns these
    columns for each row of ``docs``:

    ``document``  The input row as a struct of all its columns, regardless of their names.
    ``kept``      The remaining bytes, which may begin or end inside a character; empty for null.
    ``removed``   The maximal removed spans as ``start`` and exclusive ``end``, in order.

    Rows with the same id and text count as one document and get the same result. Different texts
    with the same id are ordered by hash, and null ids sort last. Empty input yields empty output.
    """
    if not 1 < width <= MAX_WIDTH:
        raise ValueError(f"width must be from 2 to {MAX_WIDTH}")
    spark = docs.sparkSession
    texts = docs.select(*document_key(), "text")
    with Scratch(spark, compression="zstd") as scratch, early_shuffle_cleanup(spark):
        candidates = scratch.save(
            _with_piece_bytes(find_candidate_pieces(texts, width, chunk_bytes), texts)
        )
        is_copy = col("lead") == COPY_MARKER
        pieces, copies = _split_skewed_groups(
            candidates.filter(~is_copy), width, collection_pieces, scratch
        )
        duplicate_spans = _find_duplicate_spans(
            pieces, width, collection_pieces, scratch
        )
        grouped_spans = union_all(
            [candidates.filter(is_copy), *copies, duplicate_spans]
        ).groupBy(_KEY_COLUMNS)
        spans_by_doc = materialize(
            grouped_spans.agg(collect_list(struct("start", "size")).alias("spans"))
        )

    keyed_docs = docs.select(*document_key(), struct("*").alias("document"))
    removal = apply_batched_udf(
        _remove_spans,
        _REMOVAL_SCHEMA,
        "document.text",
        "spans",
        slice_size=_SLICE_BYTES,
    ).alias("cut")
    return (
        keyed_docs.join(spans_by_doc, _KEY_COLUMNS, "left")
        .select("document", removal)
        .select("document", "cut.*")
    )


def deduplicate_text(docs: DataFrame, width: int = 100) -> DataFrame:
    """Return ``docs`` with :func:`remove_duplicate_substrings` applied to ``text``.

    Partially removed characters are dropped, as are rows reduced to whitespace. Rows without
    duplicate substrings, including null and blank texts, are unchanged.
    """

    def decode_remaining(texts: pa.Array, removed: pa.Array) -> pa.Array:
        rows = zip(
            texts.cast(pa.binary()).to_pylist(), removed.to_pylist(), strict=True
        )
        return pa.array(
            [text and _decode_remaining_text(text, spans) for text, spans in rows],
            pa.string(),
        )

    has_duplicates = F.size("removed") > 0
    source_text = when(has_duplicates, col("document.text"))
    remaining_text = apply_batched_udf(
        decode_remaining, "string", source_text, "removed", slice_size=_SLICE_BYTES
    )
    deduplicated = remove_duplicate_substrings(docs, width).select(
        "document", remaining_text.alias("rest")
    )
    deduplicated = deduplicated.filter(col("rest").isNull() | col("rest").rlike(r"\S"))
    document = col("document").withField("text", coalesce("rest", "document.text"))
    return deduplicated.select(document.alias("document")).select("document.*")


def _with_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``bytes`` to the pieces to be indexed, and merge each document's copies into spans."""
    piece = struct("start", "size", "lead")
    pieces_by_doc = pieces.groupBy(_KEY_COLUMNS).agg(collect_set(piece).alias("found"))

    def extract_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["text"], _SLICE_BYTES):
                yield from _extract_piece_bytes(batch[row_slice])

    texts_with_pieces = texts.dropDuplicates(_KEY_COLUMNS).join(
        pieces_by_doc, _KEY_COLUMNS
    )
    return map_batches(
        texts_with_pieces, extract_bytes, f"{_SPAN_SCHEMA}, lead smallint, bytes binary"
    )


def _extract_piece_bytes(texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(texts["text"], b" ")
    start, size, lead = (
        values.to_numpy() for values in texts["found"].flatten().flatten()
    )
    start = start + offsets[lengths_to_parent_indices(get_lengths(texts["found"]))]
    end, is_copy = start + size, lead == COPY_MARKER

    copies = _to_document_spans(
        texts, offsets, *merge_spans(start[is_copy], end[is_copy])
    )
    count = len(copies["start"])
    placeholders = {
        "lead": np.full(count, COPY_MARKER, np.int16),
        "bytes": pa.nulls(count, pa.binary()),
    }
    yield pa.record_batch(copies | placeholders)
    piece_indices = np.flatnonzero(~is_copy)
    for indices in np.split(
        piece_indices, range(_PIECES_PER_BATCH, len(piece_indices), _PIECES_PER_BATCH)
    ):
        content = binary_array(
            data[concat_ranges(start[indices], size[indices])],
            lengths_to_offsets(size[indices]),
        )
        pieces = _to_document_spans(texts, offsets, start[indices], end[indices])
        yield pa.record_batch(pieces | {"lead": lead[indices], "bytes": content})


def _split_skewed_groups(
    pieces: DataFrame, width: int, max_group_size: int, scratch: Scratch
) -> tuple[DataFrame, list[DataFrame]]:
    """Split skewed groups until each ``group`` has at most ``max_group_size`` pieces.

    Returns the regrouped pieces, which cover the same windows, and any additional copies found.

    The windows of a skewed group are bucketed by lead, the anchor's offset within the window.
    Windows in a narrow band of leads share more bytes than just the anchor, and those bytes form
    the new group key. At a band width of one, a group is a single window, so the loop terminates.
    """
    anchor = _slice_bytes(col("lead"), lit(anchor_width(width)))
    pieces = pieces.withColumn("group", xxhash64(anchor))
    band_width = width - anchor_width(width) + 1
    small_groups, copies = [], []
    while True:
        group_sizes = pieces.groupBy("group").count()
        skewed_groups = scratch.save(group_sizes.filter(col("count") > max_group_size))
        if skewed_groups.isEmpty():
            return union_all([*small_groups, pieces]), copies
        flagged = join_lookup(
            pieces, skewed_groups, "group", struct(*_POSITION_COLUMNS), "left"
        )
        small_groups.append(flagged.filter(col("count").isNull()).drop("count"))

        band_width = math.ceil(band_width / 4)
        split_pieces = _split_by_lead_band(
            flagged.filter(col("count").isNotNull()), width, band_width
        )
        earliest = F.min(struct(*_POSITION_COLUMNS, "size", "lead")).alias("earliest")
        deduplicated = split_pieces.groupBy("group", "bytes").agg(earliest)
        pieces = scratch.save(deduplicated.select("earliest.*", "bytes", "group"))
        copies.append(split_pieces.join(pieces, _POSITION_COLUMNS, "anti"))


def _split_by_lead_band(pieces: DataFrame, width: int, band_width: int) -> DataFrame:
    """Split each piece into one shorter piece per band of leads that its windows cover."""
    lead = col("lead").cast("long")
    band_low = col("low")
    last_lead = lead - (col("size") - width)
    band_lows = sequence(last_lead - last_lead % band_width, lead, lit(band_width))
    band_high = least(band_low + band_width - 1, lit(width - anchor_width(width)))
    new_lead = least(band_high, lead)
    size = new_lead - greatest(band_low, last_lead) + width
    return pieces.withColumn("low", explode(band_lows)).select(
        *_KEY_COLUMNS,
        (col("start") + lead - new_lead).alias("start"),
        size.alias("size"),
        new_lead.cast("smallint").alias("lead"),
        _slice_bytes(lead - new_lead, size).alias("bytes"),
        xxhash64(
            "group",
            band_low,
            _slice_bytes(lead - band_low, width - band_high + band_low),
        ).alias("group"),
    )


def _slice_bytes(offset: Column, size: Column) -> Column:
    return substring("bytes", (offset + 1).cast("int"), size.cast("int"))


def _find_duplicate_spans(
    pieces: DataFrame, width: int, collection_pieces: int, scratch: Scratch
) -> DataFrame:
    num_collections = pieces.count() // collection_pieces + 1
    scratch_dir = scratch.folder().absolute()
    collection_id = pmod("group", num_collections).cast("int")
    bucketed = pieces.select(
        *_POSITION_COLUMNS, "lead", "bytes", collection_id.alias("number")
    )
    # Collections are small but expensive to process, so size tasks by collection count, not bytes.
    cores = pieces.sparkSession.sparkContext.defaultParallelism
    partitioned = bucketed.repartitionById(
        max(num_collections // _COLLECTIONS_PER_TASK, cores), "number"
    )
    spans = partitioned.groupBy("number").applyInArrow(
        lambda table: _find_duplicates_in_collection(table, width, scratch_dir),
        _SPAN_SCHEMA,
    )
    return scratch.save(spans)


def _find_duplicates_in_collection(
    pieces: pa.Table, width: int, scratch_dir: str
) -> pa.Table:
    """Return each piece's span of windows that duplicate an earlier window in the collection."""
    doc, variant, start, lead = (
        pieces[name].to_numpy() for name in (*_POSITION_COLUMNS, "lead")
    )
    anchor = start + lead
    rank = np.argsort(np.lexsort([anchor, variant, doc]))
    collection = StringCollection(
        *flatten_bytes(pieces["bytes"].combine_chunks()), start - anchor
    )

    # All windows of a piece overlap at its anchor, so its duplicates form a single span.
    leftmost, rightmost = np.full((2, len(pieces)), -width)
    for column, piece_indices, lcp in build_suffix_array(collection, scratch_dir):
        run_starts = np.flatnonzero(lcp < width)
        if len(run_starts) < len(piece_indices):
            min_rank = np.minimum.reduceat(rank[piece_indices], run_starts)
            is_duplicate = rank[piece_indices] > np.repeat(
                min_rank, np.diff(run_starts, append=len(piece_indices))
            )
            duplicates = piece_indices[is_duplicate]
            leftmost[duplicates], rightmost[duplicates] = column, np.maximum(
                rightmost[duplicates], column
            )
    span = {"start": anchor + leftmost, "size": rightmost - leftmost + width}
    return pa.table({"doc": doc, "variant": variant, **span}).filter(rightmost > -width)


def _to_document_spans(
    texts: pa.RecordBatch | pa.Table,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict[str, np.ndarray]:
    """Convert spans of a flat buffer, whose texts start at ``offsets``, to per-document spans."""
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    keys = {name: texts[name].to_numpy()[text_indices] for name in _KEY_COLUMNS}
    return keys | {"start": starts - offsets[text_indices], "size": ends - starts}


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    data, offsets = flatten_bytes(texts)
    start, size = (values.to_numpy() for values in spans.flatten().flatten())
    start = (lengths_to_parent_indices(get_lengths(spans)) << 32) + start
    start, end = merge_spans(start, start + size)
    text_indices = start >> 32
    start = start - (text_indices << 32)
    end = end - (text_indices << 32)

    boundaries = np.column_stack(
        [offsets[text_indices] + start, offsets[text_indices] + end]
    ).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    remaining_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_lengths = np.bincount(text_indices, end - start, len(texts)).astype(
        np.int64
    )
    return struct_array(
        kept=binary_array(
            remaining_bytes, offsets - lengths_to_offsets(removed_lengths)
        ),
        removed=list_array(
            struct_array(start=start, end=end),
            np.bincount(text_indices, None, len(texts)),
        ),
    )


def _decode_remaining_text(text: bytes, removed: list[dict[str, int]]) -> str:
    starts = [0, *(span["end"] for span in removed)]
    ends = [*(span["start"] for span in removed), len(text)]
    return "".join(
        text[start:end].decode(errors="ignore")
        for start, end in zip(starts, ends, strict=True)
    )
