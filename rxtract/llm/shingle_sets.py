"""Build compact per-document word shingle sets for a similarity join.

A shingle unique to one document adds to its set size but never to an overlap, so it is counted but
not stored. Shingles that occur in exactly the same documents are collapsed into one weighted
*token*. Most documents end up with no tokens, and a pair of near-duplicates with a single token.

The text is read once and never shuffled. Each chunk of documents emits one posting per distinct
shingle, identifying its *holder*: the document or group of documents in the chunk that contains it.
Even a shingle found in a third of the corpus therefore costs one record per chunk. Shared shingles
are then shuffled back to their source chunk as *replies*.
"""

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from rxtract.llm.support.arrays import (
    binary_array,
    iter_bounded_slices,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    struct_array,
)
from rxtract.llm.support.columns import document_key, map_batches
from rxtract.llm.support.parcels import (
    HashShuffle,
    RecordLayout,
    Records,
    estimate_bucket_count,
    select,
)
from rxtract.llm.support.words import hash_ngrams, split_words, hash_words

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20

# A row id packs the partition id, the chunk index in the partition and the row index in the chunk.
_PLACE_BITS, _CHUNK_BITS = 16, 22
# The holder is the document at ``place`` if ``group`` is 0, otherwise a group that starts with it.
_POSTING_LAYOUT = RecordLayout(
    shingle=np.uint64, chunk=np.int64, place=np.uint16, group=np.int32, uses=np.int32
)
# Replies encode the holder as ``place`` for a single document or ``-group`` for a group.
_REPLY_LAYOUT = RecordLayout(
    holder=np.int32, token=np.int64, uses=np.int64, first=np.int64, weight=np.int32
)
_SCHEMA = """
    row bigint, doc_id bigint, variant bigint, n_shingles bigint, fingerprint binary,
    tokens array<struct<token: bigint, uses: bigint, weight: int>>, prefix int, anchor bigint"""


def build_shared_shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold_percent: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per row of ``docs``, with a unique ``row`` id and these columns:

    ``n_shingles``, ``fingerprint``
        The size and a 128-bit hash of the shingle set.
    ``tokens``
        The shared shingles in global order, rarest first. Empty if they make up less than
        ``threshold_percent`` of the set, since it then cannot reach the similarity threshold.
    ``prefix``
        The number of leading tokens for prefix filtering. Any two similar sets share a prefix token.
    ``anchor``
        The lowest id of any row that contains one of those tokens. Similar sets usually share it.
    """
    num_buckets = estimate_bucket_count(docs, BUCKET_BYTES)
    shuffle = HashShuffle(_POSTING_LAYOUT, "shingle", num_buckets)

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_bounded_slices(
                batch["text"], chunk_bytes, 1 << _PLACE_BITS
            )
        )
        for chunk_idx, chunk in enumerate(chunks):
            chunk_id = chunk["task"][0].as_py() << _CHUNK_BITS | chunk_idx
            postings, metadata = _build_postings(chunk, chunk_id, shingle_size)
            yield from shuffle.send(postings).to_batches()
            yield from _POSTING_LAYOUT.enclose(
                [~chunk_id], [_serialize_arrays(metadata)]
            ).to_batches()

    # Sort so that a retried task produces the same chunks.
    keyed_df = docs.select(col("doc_id").cast("long"), "text", *document_key())
    keyed_df = keyed_df.sortWithinPartitions("doc", "variant").withColumn(
        "task", spark_partition_id()
    )
    replies = shuffle.receive(
        map_batches(keyed_df, emit_postings, _POSTING_LAYOUT.schema),
        _build_replies,
        _REPLY_LAYOUT.schema,
    )
    return replies.groupBy("address").applyInArrow(
        lambda table: _sets(table, threshold_percent), _SCHEMA
    )


def hash_distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and text index of each text's distinct shingles, sorted by both."""
    words, parent_idx = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    counts = np.bincount(parent_idx, minlength=len(texts))[parent_idx]
    ngrams = [hash_ngrams(hashes, parent_idx, shingle_size)]
    ngrams += [
        hash_ngrams(hashes[counts == n], parent_idx[counts == n], n)
        for n in range(1, shingle_size)
    ]
    shingles, text_idx = map(np.concatenate, zip(*ngrams, strict=True))
    order = np.argsort(shingles, kind="stable")
    distinct_idx = order[runs(shingles[order], text_idx[order])[0]]
    return shingles[distinct_idx], text_idx[distinct_idx]


def _build_postings(
    chunk: pa.RecordBatch, chunk_id: int, shingle_size: int
) -> tuple[Records, Records]:
    """Return a chunk's postings and the document and holder metadata needed to resolve replies."""
    shingles, text_idx = hash_distinct_shingles(chunk["text"], shingle_size)
    run_starts, doc_freqs = runs(shingles)
    shared_idx = np.flatnonzero(doc_freqs > 1)
    signatures = np.add.reduceat(mix64(text_idx), run_starts)[shared_idx]
    _, representatives, inverse = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    group_ids = np.zeros(len(run_starts), np.int32)
    representatives = shared_idx[representatives]
    group_ids[shared_idx] = inverse + 1
    postings = {
        "shingle": shingles[run_starts],
        "chunk": np.full(len(run_starts), chunk_id),
        "place": text_idx[run_starts],
        "group": group_ids,
        "uses": doc_freqs,
    }

    fingerprint = np.zeros((2, len(chunk)), np.uint64)
    np.add.at(fingerprint[0], text_idx, shingles)
    np.add.at(fingerprint[1], text_idx, mix64(shingles))
    metadata = {
        "doc": chunk["doc"].to_numpy(),
        "no_id": chunk["doc_id"].is_null().to_numpy(zero_copy_only=False),
        "variant": chunk["variant"].to_numpy(),
        "size": np.bincount(text_idx, minlength=len(chunk)),
        "fingerprint": fingerprint.T.ravel(),
        "members": np.r_[
            np.arange(len(chunk)),
            text_idx[
                concat_ranges(run_starts[representatives], doc_freqs[representatives])
            ],
        ],
        "member_counts": np.r_[
            np.ones(len(chunk), np.int64), doc_freqs[representatives]
        ],
    }
    return postings, metadata


def _build_replies(parcels: pa.Table) -> pa.Table:
    """Return the shared-shingle tokens for each holder in a bucket, keyed by source chunk."""
    postings = _POSTING_LAYOUT.unpack(parcels)
    order = np.argsort(postings["shingle"])
    _, holder_counts = runs(postings["shingle"][order])
    is_shared = (np.repeat(holder_counts, holder_counts) > 1) | (
        postings["uses"][order] > 1
    )
    postings = select(postings, order[is_shared])

    run_starts, holder_counts = runs(postings["shingle"])
    row_ids = postings["chunk"] << _PLACE_BITS | postings["place"]
    group_ids = postings["group"]
    holder_hashes = mix64(mix64(row_ids) + group_ids.astype(np.uint64))
    replies = {
        "address": ~postings["chunk"],
        "holder": np.where(group_ids > 0, -group_ids, postings["place"]),
        "token": np.repeat(
            np.add.reduceat(holder_hashes, run_starts), holder_counts
        ).view(np.int64),
        "uses": np.repeat(
            np.add.reduceat(postings["uses"], run_starts, dtype=np.int64), holder_counts
        ),
        "first": np.repeat(np.minimum.reduceat(row_ids, run_starts), holder_counts),
        "weight": np.ones(len(holder_hashes), np.int32),
    }
    replies = _sum_weights_by_key(replies, ["address", "holder", "token"])
    return pa.concat_tables(
        [
            _REPLY_LAYOUT.pack(replies, replies["address"]),
            _REPLY_LAYOUT.forward(parcels),
        ]
    )


def _sets(parcels: pa.Table, threshold_percent: int) -> pa.Table:
    """Build the output rows for one chunk from its metadata and replies."""
    metadata = dict(np.load(io.BytesIO(parcels["enclosure"].drop_null()[0].as_py())))
    sizes = metadata["size"]
    num_docs = len(metadata["size"])
    replies = _sum_weights_by_key(
        _REPLY_LAYOUT.unpack(parcels), ["uses", "token", "holder"]
    )
    holder_idx = np.where(
        replies["holder"] < 0, num_docs + ~replies["holder"], replies["holder"]
    )
    member_counts = metadata["member_counts"][holder_idx]
    text_idx = metadata["members"][
        concat_ranges(
            lengths_to_offsets(metadata["member_counts"])[holder_idx], member_counts
        )
    ]
    reply_idx = np.repeat(np.arange(len(member_counts)), member_counts)

    is_candidate = (
        100 * np.bincount(text_idx, replies["weight"][reply_idx], num_docs)
        >= threshold_percent * sizes
    )
    candidate_idx = np.flatnonzero(is_candidate[text_idx])
    candidate_idx = candidate_idx[np.argsort(text_idx[candidate_idx], kind="stable")]
    text_idx = text_idx[candidate_idx]
    tokens = select(replies, reply_idx[candidate_idx])
    lengths = np.bincount(text_idx, minlength=num_docs)
    weight_before = lengths_to_offsets(tokens["weight"])
    suffix_weights = weight_before[np.cumsum(lengths)][text_idx] - weight_before[:-1]
    in_prefix = 100 * suffix_weights >= threshold_percent * sizes[text_idx]
    anchors = np.full(num_docs, np.iinfo(np.int64).max)
    np.minimum.at(anchors, text_idx[in_prefix], tokens["first"][in_prefix])

    token_structs = struct_array(
        token=tokens["token"], uses=tokens["uses"], weight=tokens["weight"]
    )
    return pa.table(
        {
            "row": ~parcels["address"][0].as_py() << _PLACE_BITS | np.arange(num_docs),
            "doc_id": pa.array(metadata["doc"], mask=metadata["no_id"]),
            "variant": metadata["variant"],
            "n_shingles": sizes,
            "fingerprint": binary_array(
                metadata["fingerprint"], 2 * np.arange(num_docs + 1)
            ),
            "tokens": list_array(token_structs, lengths),
            "prefix": np.bincount(text_idx[in_prefix], minlength=num_docs).astype(
                np.int32
            ),
            "anchor": anchors,
        }
    )


def _sum_weights_by_key(records: Records, keys: list[str]) -> Records:
    """Return one record per distinct key with its weights summed, sorted by key."""
    records = select(records, np.lexsort([records[key] for key in reversed(keys)]))
    run_starts, _ = runs(*[records[key] for key in keys])
    weights = np.add.reduceat(records["weight"], run_starts, dtype=np.int32)
    return select(records, run_starts) | {"weight": weights}


def _serialize_arrays(arrays: Records) -> bytes:
    np.savez(buffer := io.BytesIO(), **arrays)
    return buffer.getvalue()
