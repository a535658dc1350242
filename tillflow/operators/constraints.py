"""Relational constraint checks, expressed as queries that return the violations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    struct,
    trim,
    when,
)

from tillflow.operators.reshape import stack_columns, stack_tables
from tillflow.schemas import Columns


class ValidationResult(NamedTuple):
    """Rows accepted and rejected by a validation check."""

    accepted: DataFrame
    rejected: DataFrame


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate key value with its total and distinct row counts."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = row_counts.groupBy(col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    is_null = col("key_value").isNull()
    violation_type = (
        when(is_null, "null_key").otherwise("repeated_key").alias("problem")
    )
    return key_counts.filter(is_null | (col("row_count") > 1)).select(
        "key_value", violation_type, "row_count", "distinct_rows"
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and blanks per required column in one scan. Only nulls fail the check."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(col(name).isNull()).alias("null_rows"),
            count_if(trim(col(name).cast("string")) == "").alias("blank_rows"),
        )
        for name in columns
    ]
    counts = df.agg(array(*column_stats).alias("columns")).select(
        inline_outer("columns")
    )
    return counts.withColumn("passed", col("null_rows") == 0)


def orphan_keys(
    df: DataFrame, dimensions: Mapping[str, DataFrame], *measures: Column
) -> DataFrame:
    """Aggregate measures per ``key_column`` and non-null ``key_value`` missing from its dimension.

    The input is scanned once and pre-aggregated, so a hot key enters the join as a single row.
    """
    join_keys = ["key_column", "key_value"]
    stacked = df.select(
        stack_columns(*join_keys, {name: col(name) for name in dimensions}), "*"
    )
    dimension_keys = {
        name: table.select(col(name).alias("key_value"))
        for name, table in dimensions.items()
    }
    key_measures = (
        stacked.filter("key_value IS NOT NULL").groupBy(*join_keys).agg(*measures)
    )
    return key_measures.join(
        stack_tables("key_column", dimension_keys), join_keys, "left_anti"
    )


def conforms_to_schema(df: DataFrame, schema: Columns) -> Column:
    """Return a predicate for rows that can be cast losslessly to the declared types.

    Raises ``ValueError`` if a declared column is missing.
    """
    actual_types = dict(df.dtypes)
    missing = [name for name in schema if name not in actual_types]
    if missing:
        raise ValueError(f"the input lacks the declared columns {', '.join(missing)}")
    round_trip_checks = (
        col(name).try_cast(dtype).try_cast(actual_types[name]).eqNullSafe(col(name))
        for name, dtype in schema.items()
        if dtype != actual_types[name]
    )
    return reduce(Column.__and__, round_trip_checks, lit(True))


def enforce_schema(df: DataFrame, schema: Columns) -> ValidationResult:
    """Apply the schema's column order and types, rejecting rows that cannot be cast losslessly."""
    is_valid = conforms_to_schema(df, schema)
    casts = (
        f"TRY_CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return ValidationResult(
        df.filter(is_valid).selectExpr(*casts), df.filter(~is_valid)
    )
