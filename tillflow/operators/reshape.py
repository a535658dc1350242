"""Helpers to union tables, unpivot columns and build small DataFrames from literals."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct

from tillflow.schemas import Columns, to_ddl


def from_records(
    spark: SparkSession, records: Sequence[Mapping], schema: Columns
) -> DataFrame:
    """Load a few JSON-compatible records, avoiding the Python tasks of ``createDataFrame``."""
    records_json = lit(json.dumps(records))
    parsed = from_json(
        records_json, f"array<struct<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def stack_tables(label: str, tables: Mapping[object, DataFrame]) -> DataFrame:
    """Union the tables, adding the source table's name as a leading ``label`` column."""
    return union_all(
        df.select(lit(name).alias(label), "*") for name, df in tables.items()
    )


def stack_columns(label: str, value: str, columns: Mapping[str, Column]) -> Column:
    """Return a generator column that unpivots ``columns`` into (``label``, ``value``) rows."""
    structs = (
        struct(lit(name).alias(label), col.alias(value))
        for name, col in columns.items()
    )
    return inline(array(*structs))
