"""Tests for lake tables and the shared workspace folder."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import expr

from tests.support import rows_of
from tillflow import workspace
from tillflow.sources.lake import AppendTable, PartitionedTable, SnapshotTable

COLUMNS = {"id": "bigint"}


def ids(df):
    return [row_id for (row_id,) in rows_of(df)]


def make_failing_df(spark):
    return spark.range(8, numPartitions=4).selectExpr(
        "IF(id = 7, raise_error('boom'), id) AS id"
    )


@pytest.mark.parametrize("kind", [AppendTable, SnapshotTable, PartitionedTable])
def test_unwritten_table_is_empty_with_declared_schema(lake, kind):
    df = kind(lake, "test", "numbers", COLUMNS).read()
    assert (df.dtypes, df.count()) == ([("id", "bigint")], 0)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_with_batch_id_is_idempotent(spark, lake, file_format):
    table = AppendTable(replace(lake, format=file_format), "test", "numbers", COLUMNS)
    table.append(spark.range(2), 0)
    table.append(spark.range(2), 0)
    table.append(spark.range(5, 6))
    assert ids(table.read()) == [0, 1, 5]
    assert ids(table.read_commits(table.commits(before=1))) == [0, 1]


def test_failed_append_commits_no_rows(spark, lake):
    table = AppendTable(lake, "test", "numbers", COLUMNS)
    with pytest.raises(Exception, match="boom"):
        table.append(make_failing_df(spark), 0)
    assert ids(table.read()) == []
    table.append(spark.range(1), 0)
    assert ids(table.read()) == [0]


def test_snapshot_replace_is_atomic(spark, lake):
    table = SnapshotTable(lake, "test", "numbers", COLUMNS)
    for size in (3, 2, 1):
        table.replace(spark.range(size))
    with pytest.raises(Exception, match="boom"):
        table.replace(make_failing_df(spark))
    assert ids(table.read()) == [0]
    assert ids(table.read(before=2)) == [0, 1]
    assert ids(spark.read.parquet(*table.superseded())) == [0, 1, 2]


def test_only_written_partitions_are_replaced(spark, lake):
    table = PartitionedTable(lake, "test", "numbers", COLUMNS)
    partition_expr = expr("id div 10")
    table.replace_partitions(spark.range(8, 12), partition_expr)
    files_before = table.read([0]).inputFiles()
    table.replace_partitions(spark.range(19, 21), partition_expr)

    assert ids(table.read()) == [8, 9, 19, 20]
    assert table.read([0]).inputFiles() == files_before
    assert ids(spark.read.parquet(*table.superseded())) == [10, 11]


def test_materialize_writes_to_shared_folder(spark):
    (file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(workspace.shared_folder(spark)).name in file


def test_scratch_files_are_removed_on_delete_or_context_exit(spark):
    def file_exists(df):
        return Path(urlsplit(df.inputFiles()[0]).path).exists()

    outer_df = workspace.materialize(spark.range(1))
    with workspace.own_scratch():
        (inner_df,) = workspace.run_concurrently(
            spark, workspace.materialize, [outer_df]
        )
        assert file_exists(inner_df)
    assert file_exists(outer_df) and not file_exists(inner_df)
    workspace.delete_materialized(outer_df)
    assert not file_exists(outer_df)


def make_stub_session(master, shared_dir=None):
    """Create a stub SparkSession, since a real session cannot change its master."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.SHARED_FOLDER_SETTING: shared_dir}
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    assert (
        workspace.shared_folder(make_stub_session(master, "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_stub_session(master))


def test_local_session_reuses_temporary_folder():
    session = make_stub_session("local[2]")
    assert workspace.shared_folder(session) == workspace.shared_folder(session)
