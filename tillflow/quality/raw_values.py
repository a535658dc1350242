"""Profile raw bronze fields and report values that fail to parse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, length, lit, when

from tillflow.functions import measures
from tillflow.functions.clock import second_of_day
from tillflow.functions.dates import as_date, parse_date
from tillflow.functions.numbers import is_number, parse_number
from tillflow.schemas import LINE_FIELDS, NUMBER_TYPES


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def column_profile(df: DataFrame, columns: Sequence[str] = LINE_FIELDS) -> DataFrame:
    """Profile string columns: null, empty and distinct counts, lengths and the most common value.

    All columns are profiled in one scan. An empty input still produces one row per column.
    """
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    value = col("raw_value")
    count = col("row_count")
    return (
        _value_counts(df, columns)
        .union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            measures.total(when(value.isNull(), count)).alias("null_count"),
            measures.total(when(value == "", count)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            measures.top_by_score(value, count).alias("top_value"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def cast_failures(bronze: DataFrame) -> DataFrame:
    """Report raw values that parse to null, with the failure reason and row count.

    Values are parsed before aggregation, so only failures are shuffled.
    """
    parsed = {
        name: parse_number(name, sql_type) for name, sql_type in NUMBER_TYPES.items()
    }
    parsed.update(
        order_date=parse_date("order_date"), order_time=second_of_day("order_time")
    )
    failures = bronze.select(
        *(
            when(result.isNull(), col(name)).alias(name)
            for name, result in parsed.items()
        )
    )
    is_overflow = col("column_name").isin(*NUMBER_TYPES) & is_number("raw_value")
    reason = when(is_overflow, "overflow").otherwise("invalid").alias("reason")
    counts = _value_counts(failures, list(parsed)).filter("raw_value IS NOT NULL")
    return counts.select("column_name", "raw_value", reason, "row_count")


def swapped_dates(bronze: DataFrame, max_delay_days: int = 2) -> DataFrame:
    """Find order dates that are consistent with their ingest date only when parsed month-first."""
    date_counts = bronze.groupBy(
        col("order_date").alias("raw_date"), as_date("ingest_time").alias("ingest_date")
    ).agg(F.count("*").alias("row_count"))
    parsed_dates = date_counts.select(
        "raw_date",
        "ingest_date",
        parse_date("raw_date").alias("day_first"),
        parse_date("raw_date", day_first=False).alias("month_first"),
        "row_count",
    )
    day_first_in_range, month_first_in_range = (
        datediff("ingest_date", date_col).between(0, max_delay_days).eqNullSafe(True)
        for date_col in ("day_first", "month_first")
    )
    return parsed_dates.filter(month_first_in_range & ~day_first_in_range)
