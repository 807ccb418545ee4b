"""Tests for workspace output tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from rxtract.sources.partitioned import PartitionedTable
from rxtract.sources.storage import Scratch, get_shared_folder
from rxtract.sources.workspace import Workspace, table_name
from tests.support import crashing, unregister_tables


def ids(df):
    return sorted(row.id for row in df.collect())


def to_local_path(location):
    return Path(urlparse(location).path)


def test_overwrite_can_read_from_target_table(spark, workspace):
    workspace.overwrite("numbers", spark.range(3))
    for _ in range(3):
        workspace.overwrite(
            "numbers", workspace.read("numbers").selectExpr("id + 1 AS id")
        )
    assert ids(workspace.read("numbers")) == [3, 4, 5]


def test_failed_write_preserves_previous_state(spark, workspace):
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    workspace.overwrite("old", spark.range(2))
    for table in ("old", "new"):
        with pytest.raises(Exception, match="is not true"):
            workspace.overwrite(table, failing_df)
    unregister_tables(workspace)
    reopened = Workspace(spark, workspace.namespace)
    assert ids(reopened.read("old")) == [0, 1]
    assert not reopened.exists("new")


def test_reopening_recovers_write_missing_from_catalog(spark, workspace, monkeypatch):
    workspace.overwrite("numbers", spark.range(1))
    monkeypatch.setattr(workspace, "_point", lambda table, folder: None)
    workspace.overwrite("numbers", spark.range(2))
    assert ids(workspace.read("numbers")) == [0]
    assert ids(Workspace(spark, workspace.namespace).read("numbers")) == [0, 1]

    monkeypatch.delattr(Workspace, "_point")
    assert Workspace(spark, workspace.namespace).exists("numbers")


def test_appends_match_columns_by_name_and_are_immediately_visible(spark, workspace):
    workspace.append("pairs", spark.sql("SELECT 1L AS id, 'a' AS name"))
    assert workspace.read("pairs").count() == 1
    workspace.append("pairs", spark.sql("SELECT 'b' AS name, 2 AS id"))
    assert sorted(workspace.read("pairs").collect()) == [(1, "a"), (2, "b")]


def test_append_to_externally_created_table_preserves_rows(spark, workspace):
    spark.range(2).write.saveAsTable(workspace.qualified("numbers"))
    workspace.append("numbers", spark.range(2, 3))
    assert ids(Workspace(spark, workspace.namespace).read("numbers")) == [0, 1, 2]


def test_sql_resolves_tables_in_current_namespace(spark, workspace):
    workspace.overwrite("numbers", spark.range(2))
    workspace.use()
    try:
        spark.sql("INSERT INTO numbers VALUES (2)")
        assert ids(spark.sql("SELECT * FROM numbers")) == [0, 1, 2]
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_overwrite_allows_schema_change(spark, workspace):
    workspace.overwrite("things", spark.range(1))
    workspace.overwrite("things", spark.sql("SELECT array('a', NULL) AS items"))
    assert workspace.read("things").first().items == ["a", None]


def test_overwrite_retains_latest_two_versions(spark, workspace):
    for num_rows in range(1, 6):
        Workspace(spark, workspace.namespace).overwrite(
            "numbers", spark.range(num_rows)
        )
    version_dirs = to_local_path(workspace.folder_of("numbers")).parent.iterdir()
    assert sorted(spark.read.parquet(str(path)).count() for path in version_dirs) == [
        4,
        5,
    ]
    assert (workspace.read("numbers").count(), workspace.version_of("numbers")) == (
        5,
        5,
    )


def test_upsert_rewrites_only_affected_partition_and_is_atomic(spark, workspace):
    def upsert(*bounds):
        def merge(df):
            merged_files.append(df.inputFiles())
            return df.distinct()

        table = PartitionedTable(
            Workspace(spark, workspace.namespace), "numbers", ["id"], 8
        )
        table.upsert(spark.range(*bounds), merge)
        return set(table.read().inputFiles())

    merged_files = []
    before, after = upsert(100), upsert(100, 101)
    assert (len(before), len(before & after), len(before & set(merged_files[1]))) == (
        8,
        7,
        1,
    )
    assert ids(workspace.read("numbers")) == list(range(101))
    with crashing(workspace, "overwrite", "numbers", after=0):
        upsert(200)
    assert upsert(0) == after and ids(workspace.read("numbers")) == list(range(101))


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    workspace = Workspace(spark, location=str(tmp_path / "it's here"))
    workspace.overwrite("numbers", spark.range(2))
    assert ids(Workspace(spark, workspace.namespace).read("numbers")) == [0, 1]
    assert (tmp_path / "it's here" / "tables" / "numbers").is_dir()


def test_identifiers_are_validated_and_do_not_collide(spark, workspace):
    with pytest.raises(ValueError):
        Workspace(spark, "a` LOCATION '/")
    with pytest.raises(ValueError):
        workspace.overwrite("../outside", spark.range(1))
    assert table_name("replies", "a-b") != table_name("replies", "a_b")


def test_scratch_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with Scratch(spark) as scratch:
        saved_path = to_local_path(scratch.save(spark.range(3)).inputFiles()[0])
        assert (
            saved_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and saved_path.exists()
        )
    assert not saved_path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
