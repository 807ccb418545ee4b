"""Read and write token ids as compact binary files, in document order.

Token ids are remapped to their corpus frequency rank, so that the 256 most frequent take one byte,
and are encoded with Stream VByte. The output directory contains:

``ranks/``   Parquet: ``rank``, ``id`` and frequency (``uses``) of every token id in the corpus.
``tokens/``  The binary files. They are written with Spark's text writer, whose commit protocol
             works on any file system; that is also why they have a ``.txt`` extension.
``index/``   Parquet: each ``file`` and its global token offset, ``start``. Written last.

A file is a sequence of blocks. All numbers are little-endian:

=================  ======================================================
header             ``SVB1``, then document, token and data byte counts
                   as uint32
per document       ``doc_id`` int64, non-null flag uint8, token count
                   uint32
control, data      Stream VByte encoding of the block's token ranks
terminator         a line feed
=================  ======================================================
"""

import math
import struct
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    regexp_extract,
    substring_index,
)
from tokenizers import Tokenizer

from rxtract.llm import stream_vbyte
from rxtract.llm.support.arrays import (
    binary_array,
    iter_bounded_slices,
    flatten_bytes,
    get_lengths,
    list_array,
    lengths_to_offsets,
)
from rxtract.llm.support.columns import apply_batched_udf, document_key, map_batches
from rxtract.llm.support.vocabulary import (
    encode_by_word,
    read_tokenizer,
    supports_per_word_encoding,
)
from rxtract.llm.support.words import WordCache, sanitize_utf8
from rxtract.relational.joins import fits_broadcast
from rxtract.sources.local import create_local_df
from rxtract.sources.storage import Scratch

IDS_PER_TASK = 1 << 24
IDS_PER_BLOCK = 1 << 19
BLOCKS_PER_FILE = 16

_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4sIII"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("count", "<u4")])
_RANKS_SCHEMA = "rank int, id int, uses bigint"
_INDEX_SCHEMA = "file string, start bigint"


class Block(NamedTuple):
    """The sections of one block, as zero-copy views of the file buffer."""

    documents: np.ndarray
    control: np.ndarray
    data: np.ndarray
    count: int


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    *,
    ids_per_task: int = IDS_PER_TASK,
    ids_per_block: int = IDS_PER_BLOCK,
) -> None:
    """Encode each ``text`` with ``tokenizers``, without truncation, and write to a new directory.

    Every row becomes one document terminated by ``eos_token_id``; a null or blank text yields only
    that token. Documents are sorted by ``doc_id``, nulls last, with ties broken by a hash of the
    text. Ties in token frequency are broken by token id. Other columns are ignored, and empty input
    produces a directory that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    encoder = _Encoder(read_tokenizer(tokenizer_path), eos_token_id)
    ids = apply_batched_udf(encoder, "binary", "text", slice_size=_SLICE_BYTES)
    dtype = encoder.dtype
    with Scratch(spark, compression="zstd") as scratch:
        # A unique row id lets range partitioning split large groups of duplicates, avoiding skew.
        row_id = monotonically_increasing_id().alias("serial")
        encoded = scratch.save(
            docs.select("doc_id", *document_key(), row_id, ids.alias("ids"))
        )
        ranking = _rank_ids_by_frequency(encoded, dtype)
        create_local_df(spark, ranking, _RANKS_SCHEMA).coalesce(1).write.parquet(
            f"{output_dir}/ranks"
        )

        rank_of_id = np.zeros(encoder.id_count, np.uint32)
        rank_of_id[[token_id for _, token_id, _ in ranking]] = np.arange(len(ranking))
        num_tasks = math.ceil(sum(count for _, _, count in ranking) / ids_per_task)
        sort_keys = ["doc", "variant", "serial"]
        sorted_docs = (
            encoded.repartitionByRange(
                max(num_tasks, spark.sparkContext.defaultParallelism), *sort_keys
            )
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "ids")
        )
        encode = partial(
            _encode_blocks,
            dtype=dtype,
            rank_of_id=rank_of_id,
            ids_per_block=ids_per_block,
        )
        writer = (
            map_batches(sorted_docs, encode, "block binary")
            .selectExpr("string(block)")
            .write
        )
        writer.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(
            f"{output_dir}/tokens", "none", "\n"
        )
    _build_file_index(_files(spark, output_dir)).write.parquet(f"{output_dir}/index")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset) and ``ids`` for each document.

    The ids are packed as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{input_dir}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    id_of_rank = ranks["id"].to_numpy().astype("<u4")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{input_dir}/index")
    index = broadcast(index) if fits_broadcast(index) else index
    files = _files(spark, input_dir).join(index, "file")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, start in zip(
                batch["content"], batch["start"].to_pylist(), strict=True
            ):
                for block in parse_blocks(content.as_buffer()):
                    yield _decode_block(block, start, id_of_rank)
                    start += block.count

    return map_batches(files, decode, "doc_id bigint, start bigint, ids binary")


def parse_blocks(content: bytes | pa.Buffer) -> Iterator[Block]:
    """Yield the blocks of a file, which may be memory-mapped. Raise ``ValueError`` if malformed."""
    remaining = np.frombuffer(content, np.uint8)
    header_size = struct.calcsize(_HEADER_FORMAT)
    while len(remaining):
        if len(remaining) < header_size or remaining[: len(_MAGIC)].tobytes() != _MAGIC:
            raise ValueError("not a block of token ids")
        _, num_docs, num_tokens, data_size = struct.unpack_from(
            _HEADER_FORMAT, remaining
        )
        sizes = [
            num_docs * _DOCUMENT_DTYPE.itemsize,
            stream_vbyte.count_control_bytes(num_tokens),
            data_size,
            1,
        ]
        doc_table, control, data, terminator, remaining = np.split(
            remaining[header_size:], np.cumsum(sizes)
        )
        if terminator.tobytes() != b"\n":
            raise ValueError("a block of token ids is cut off")
        yield Block(doc_table.view(_DOCUMENT_DTYPE), control, data, num_tokens)


class _Encoder:
    """Tokenizes each text, appends the EOS id and packs the ids in the smallest dtype that fits."""

    def __init__(self, tokenizer_json: str, eos_token_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = supports_per_word_encoding(tokenizer_json)
        self._end_id = eos_token_id
        self.id_count = max(eos_token_id, *self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.min_scalar_type(self.id_count - 1)

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids = (
            encode_by_word(texts, self._word_ids)
            if self._by_word
            else self._encode_whole(texts)
        )
        counts = get_lengths(ids)
        flat_ids = ids.flatten().to_numpy().astype(self.dtype)
        ids_with_eos = np.insert(flat_ids, np.cumsum(counts), self._end_id)
        return binary_array(ids_with_eos, lengths_to_offsets(counts + 1))

    @cached_property
    def _word_ids(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            word_idx = np.array(encoding.word_ids, np.int64)
            counts[start : start + len(batch)] = np.bincount(
                word_idx, minlength=len(batch)
            )
        return list_array(np.array(ids, self.dtype), counts)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        sanitized = sanitize_utf8(texts).to_pylist()
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in sanitized
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


def _rank_ids_by_frequency(
    encoded: DataFrame, dtype: np.dtype
) -> list[tuple[int, int, int]]:
    """Return (rank, id, corpus frequency) tuples. Collects at most one row per vocabulary entry."""

    def count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["ids"], _SLICE_BYTES):
                counts = np.bincount(
                    flatten_bytes(batch["ids"][row_slice])[0].view(dtype)
                )
                yield pa.record_batch(
                    {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
                )

    partial_counts = map_batches(
        encoded.select("ids"), count_ids, "id bigint, uses bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).collect()
    totals.sort(key=lambda row: (-row.uses, row.id))
    return [(rank, row.id, row.uses) for rank, row in enumerate(totals)]


def _encode_blocks(
    batches: Iterable[pa.RecordBatch],
    dtype: np.dtype,
    rank_of_id: np.ndarray,
    ids_per_block: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_bounded_slices(
            batch["ids"], ids_per_block * dtype.itemsize
        ):
            doc_id, (packed, offsets) = batch["doc_id"][row_slice], flatten_bytes(
                batch["ids"][row_slice]
            )
            ranks = rank_of_id[packed.view(dtype)]
            control, data = stream_vbyte.encode(ranks)
            documents = np.empty(len(doc_id), _DOCUMENT_DTYPE)
            documents["doc_id"] = doc_id.fill_null(0)
            documents["has_id"] = doc_id.is_valid()
            documents["count"] = np.diff(offsets) // dtype.itemsize
            header = struct.pack(
                _HEADER_FORMAT, _MAGIC, len(documents), len(ranks), len(data)
            )
            yield pa.record_batch(
                {"b": [b"".join([header, documents.tobytes(), control, data])]}
            )


def _decode_block(block: Block, start: int, id_of_rank: np.ndarray) -> pa.RecordBatch:
    ids = id_of_rank[stream_vbyte.decode(block.control, block.data, block.count)]
    doc_id, has_id, counts = (
        block.documents[name].copy() for name in _DOCUMENT_DTYPE.names
    )
    offsets = lengths_to_offsets(counts)
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_id, mask=~has_id),
            "start": start + offsets[:-1],
            "ids": binary_array(ids, offsets),
        }
    )


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{base_dir}/tokens")
    return files.select(substring_index("path", "/", -1).alias("file"), "content")


def _build_file_index(files: DataFrame) -> DataFrame:
    """Compute each file's global token offset: its task's offset plus its offset in that task."""

    def count_ids(contents: pa.Array) -> pa.Array:
        counts = [
            sum(b.count for b in parse_blocks(content.as_buffer()))
            for content in contents
        ]
        return pa.array(counts, pa.int64())

    counts_by_file = files.select(
        "file",
        regexp_extract("file", r"^part-(\d+)", 1).cast("int").alias("task"),
        regexp_extract("file", r"c(\d+)\.txt$", 1).cast("int").alias("turn"),
        apply_batched_udf(
            count_ids, "bigint", "content", slice_size=_SLICE_BYTES
        ).alias("ids"),
    )
    offset_in_task = F.sum("ids").over(
        Window.partitionBy("task").orderBy("turn")
    ) - col("ids")
    counts_by_task = (
        counts_by_file.withColumn("in_task", offset_in_task)
        .groupBy("task")
        .agg(
            F.sum("ids").alias("ids"),
            collect_list(F.struct("file", "in_task")).alias("files"),
        )
    )
    task_offset = F.sum("ids").over(Window.orderBy("task")) - col("ids")
    offsets = counts_by_task.withColumn("before", task_offset).select(
        "before", inline("files")
    )
    return offsets.select("file", (col("before") + col("in_task")).alias("start"))
