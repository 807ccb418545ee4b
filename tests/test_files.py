"""Tests for byte-exact file writes and lossless import of edge-case records (synthetic data)."""

from collections import Counter
from pathlib import Path

from rxtract.plans import baseline_results, loading
from rxtract.sources.local import create_local_df
from rxtract.sources.text_files import file_key, write_text_files
from tests.awkward import CSV_HEADER
from tests.support import write_tables


def test_writes_one_byte_exact_file_per_text(spark, tmp_path):
    edge_cases = ["no end", "\n", "a\r\n", "β", "\ufeffa\0"]
    texts = dict(enumerate(edge_cases + [f"{i}\n" for i in range(50)]))
    df = create_local_df(
        spark, [*texts.items(), (-1, None), (-2, "")], "id bigint, body string"
    )
    index_df = write_text_files(df, "id", "body", str(tmp_path))
    files_df = spark.read.load(str(tmp_path), "binaryFile", recursiveFileLookup=True)
    stored_rows = files_df.join(
        index_df, file_key("path") == index_df.file, "full"
    ).collect()
    assert {row.id: row.content.decode() for row in stored_rows} == texts
    directories = {Path(row.path).parent for row in stored_rows}
    assert len(directories) <= 3 + spark.sparkContext.defaultParallelism


def test_csv_import_drops_any_number_of_extra_fields(spark, tmp_path):
    text = f'{CSV_HEADER}\nwide|[a]|[b]{"|x" * 70_000}|"two\nlines"{"|" * 70_000}\nnext|[c]|[d]'
    data_dir = write_tables(tmp_path, baseline_exports=[(7, "wide", text)])
    assert sorted(baseline_results.import_baseline_csv(spark, data_dir).collect()) == [
        (7, "next", ["c"], ["d"]),
        (7, "wide", ["a"], ["b"]),
    ]


def test_task_count_scales_with_export_size_not_file_count(spark, tmp_path, configure):
    exports = [(i, "small", f"{CSV_HEADER}\ns{i}|[a]|[b]\n") for i in range(80)]
    data_dir = write_tables(tmp_path, baseline_exports=exports)

    def import_and_count_files(max_partition_bytes):
        configure({"spark.sql.files.maxPartitionBytes": max_partition_bytes})
        original_conf = spark.conf.getAll
        imported_df = baseline_results.import_baseline_csv(spark, data_dir)
        assert spark.conf.getAll == original_conf
        assert sorted(imported_df.collect()) == [
            (n, f"s{n}", ["a"], ["b"]) for n in range(80)
        ]
        return len(imported_df.inputFiles())

    assert (
        import_and_count_files("16m")
        <= spark.sparkContext.defaultParallelism + 1
        < import_and_count_files("256k")
    )


def test_preserves_records_of_edge_case_and_duplicate_exports_in_one_task(
    spark, tmp_path
):
    valid_csv = f"{CSV_HEADER}\ns|['a' 'b']|[c, d]"
    exports = [
        (1, "null", None),
        (2, "empty", ""),
        (3, "header", CSV_HEADER),
        (None, "no id", valid_csv),
    ]
    exports += [
        (4, "gaps", f'{CSV_HEADER}\n\n"two\nlines"\n|noise|[]\n'),
        *[(5, "again", valid_csv)] * 20,
    ]
    data_dir = write_tables(tmp_path, baseline_exports=exports)
    imported_rows = baseline_results.import_baseline_csv(spark, data_dir).collect()
    expected = [(file_id, "s", ["a", "b"], ["c", "d"]) for file_id in [None, *[5] * 20]]
    expected += [(4, "two\nlines", None, None), (4, None, [], [])]
    assert Counter(repr(tuple(row)) for row in imported_rows) == Counter(
        map(repr, expected)
    )


def test_ingestion_ignores_long_numbers_and_rejects_byte_order_marks(spark, tmp_path):
    bom_line = '\ufeff{"sentence":"s","spans":[]}'
    lines = [
        bom_line,
        bom_line,
        '{"sentence":"long","spans":[],"n":%s}' % ("9" * 1_500),
    ]
    data_dir = write_tables(
        tmp_path, annotation_lines=[(i, "train", line) for i, line in enumerate(lines)]
    )
    result_df = loading.ingest_annotation_files(spark, data_dir).orderBy("accepted")
    expected = [(None, bom_line), (None, bom_line), ("long", None)]
    assert result_df.select("sentence", "bad_line").collect() == expected
