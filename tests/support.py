"""Helpers to build inputs and compare results."""

import importlib
import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.filesystem import Folder
from tillflow.sources.files import FileTable


def make_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def rows_of(table):
    """Return the rows of a DataFrame or an Arrow table as sorted tuples, nulls last."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(job):
    """Return the reference SQL for a job's expected result, or None if it has none."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


def _close(left, right):
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else left == right
    )


def assert_matches(actual, expected):
    """Assert a DataFrame has an Arrow table's column names, types and rows, ignoring row order."""
    actual = actual.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df):
    """Return per-shuffle row counts of a collected DataFrame, to three significant digits."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        float(count)
        for count in re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)
    ]


def count_scanned_rows(df):
    """Count the rows output by the file scan, before filtering. The plan must have no joins."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_after_commit(monkeypatch, path):
    """Simulate a crash immediately after a job commits to the table at ``path``."""
    original_rename = Folder.rename

    def rename_then_fail(folder, name, new_name):
        original_rename(folder, name, new_name)
        if folder.path == path:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "rename", rename_then_fail)
        yield


class Inbox:
    """A landing directory that receives one Parquet file per batch, with a source to read it."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self._folder = folder
        self.source = FileTable(spark, str(folder))

    def deliver(self, table):
        path = self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(table, path)
        return path


def split_into_thirds(table):
    """Split an Arrow table into three consecutive slices."""
    slice_size = -(-table.num_rows // 3)
    return [table.slice(i * slice_size, slice_size) for i in range(3)]
