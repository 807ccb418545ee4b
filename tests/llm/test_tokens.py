"""Tests that byte-pair encoding matches the tokenizers library and that token files round-trip."""

import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rxtract.llm import jobs, stream_vbyte
from rxtract.llm.bpe import BytePairCodec
from rxtract.llm.support.vocabulary import read_tokenizer
from rxtract.llm.token_files import parse_blocks, read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, collect_column
from tests.support import read_input_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec()


@pytest.fixture
def byte_level_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_codec_matches_library_on_edge_case_and_long_texts(spark, library, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 40_000),
    ]
    docs_df = documents(spark, enumerate(texts))
    expected_ids = [encode_token_ids(library, text) for text in texts]
    assert collect_column(docs_df, codec.encode("text")) == expected_ids
    expected_texts = [
        library.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    assert collect_column(docs_df, codec.decode(codec.encode("text"))) == expected_texts


def test_encodes_arbitrary_unicode_and_overlapping_pairs(library):
    rng = random.Random(2)
    code_points = [
        *range(0x600),
        *rng.sample(range(0x600, 0xD800), 2_000),
        0x1E4D0,
        0x10D50,
        0x10FFFF,
    ]
    texts = [
        f"a{chr(code_point)}'S J{chr(code_point)}1 Ab,{chr(code_point)}."
        for code_point in code_points
    ]
    texts += [
        "".join(rng.choices("aaaoH!'., ", k=rng.randrange(40))) for _ in range(500)
    ]
    actual = BytePairCodec().encode_batch(pa.array(texts)).to_pylist()
    assert actual == [encode_token_ids(library, text) for text in texts]


def test_handles_invalid_utf8_and_unknown_token_ids(spark, library, codec):
    # The text is deliberately invalid UTF-8.
    input_df = spark.sql(
        "SELECT string(X'61FF62') AS text, array(320, NULL, -1, 99999, 321) AS ids"
    )
    null_ids = lit(None).cast("array<int>")
    actual = input_df.select(
        codec.encode("text"), codec.decode("ids"), codec.decode(null_ids)
    ).first()
    assert actual == (encode_token_ids(library, "a\ufffdb"), "a</w> b</w>", "")


def test_rejects_unsupported_tokenizer(byte_level_file):
    with pytest.raises(ValueError, match="word ends"):
        BytePairCodec(byte_level_file)


def test_round_trip_job_checksums_match_library(spark, small_data, library):
    expected_bpe_rows = []
    expected_file_rows = []
    offset = 0
    for row in sorted(
        read_input_rows(small_data, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = encode_token_ids(library, row["text"])
        digests = sha256(" ".join(map(str, ids))), sha256(library.decode(ids, False))
        expected_bpe_rows.append((row["doc_id"], len(ids), *digests))
        expected_file_rows.append(
            (
                row["doc_id"],
                offset,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 1], "<u4")),
            )
        )
        offset += len(ids) + 1
    assert (
        sorted(jobs.byte_pair_round_trip(spark, small_data).collect())
        == expected_bpe_rows
    )
    assert (
        sorted(jobs.token_file_round_trip(spark, small_data).collect())
        == expected_file_rows
    )


def test_stream_vbyte_byte_layout_and_round_trip():
    values = np.array([0, 256, 65_536, 2**32 - 1, 255])
    control, data = stream_vbyte.encode(values)
    assert control.tobytes() == bytes([0b11_10_01_00, 0])
    assert data.tobytes().hex(" ") == "00 00 01 00 00 01 ff ff ff ff ff"
    for count in range(len(values) + 1):
        encoded = stream_vbyte.encode(values[:count])
        assert stream_vbyte.decode(*encoded, count).tolist() == values[:count].tolist()
    with pytest.raises(ValueError):
        stream_vbyte.decode(control, data[:-1], len(values))


@pytest.mark.parametrize(("by_word", "end_id"), [(True, 1), (False, 70_000)])
def test_sharded_token_files_preserve_all_rows_in_order(
    spark, tmp_path, byte_level_file, by_word, end_id
):
    rng = random.Random(3)
    tokenizer_path = None if by_word else byte_level_file
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 9_000),
        *[generate_text(rng, 12) for _ in range(150)],
    ]
    rows = [(-9, "twice"), (-9, "twice"), *enumerate(texts), (None, "no id")]
    docs_df = documents(spark, rng.sample(rows, len(rows)))
    write_token_files(
        docs_df,
        str(tmp_path),
        end_id,
        tokenizer_path,
        ids_per_task=4_000,
        ids_per_block=40,
    )

    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_path))
    expected_ids = [[*encode_token_ids(tokenizer, text), end_id] for _, text in rows]
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [
        (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in actual
    ] == list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, expected_ids), initial=0),
            expected_ids,
        )
    )
    token_counts = Counter(token for ids in expected_ids for token in ids)
    ranking = spark.read.parquet(str(tmp_path / "ranks")).orderBy("rank").collect()
    assert [row.id for row in ranking] == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )

    files = sorted((tmp_path / "tokens").glob("part-*"))
    assert any("c001" in file.name for file in files)
    with pytest.raises(ValueError, match="cut off"):
        list(parse_blocks(files[0].read_bytes()[:-2]))
