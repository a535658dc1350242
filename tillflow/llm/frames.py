"""Shared DataFrame and column helpers for the corpus operators, using only built-in expressions."""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    from_json,
    inline,
    lit,
    log2,
    shiftrightunsigned,
    translate,
    xxhash64,
)

from tillflow.functions import ColumnOrName
from tillflow.workspace import materialize, release_memory

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark does not split a file this small into enough tasks to keep even one machine busy.
_SMALL_INPUT_BYTES = 24 << 20


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def text_or_empty() -> Column:
    """Return the ``text`` column as a string, replacing nulls with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and any extra columns, dropping null ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return drop_null_ids(docs).select(
        doc_id, text_or_empty().alias("text"), *extra_cols
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores before expensive work; leave large ones as is."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(estimated_bytes)) > _SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared directory, clean up its shuffle files and read it back.

    A pipeline of such steps survives executor loss and needs only enough disk for its largest
    step. Session memory used for query planning is released after each step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        result = materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    release_memory(df.sparkSession)
    return result


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(inline(lit(None).cast(f"array<struct<{schema}>>")))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and other special characters are literal."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``excluded_docs`` on ``doc_id``, preserving the input columns."""
    join_key = unique_column_name(docs, "unwanted_id")
    excluded_ids = excluded_docs.select(col("doc_id").alias(join_key))
    return drop_null_ids(docs).join(
        excluded_ids, col("doc_id") == col(join_key), "left_anti"
    )


def most_frequent(df: DataFrame, count: Column, limit: int) -> DataFrame:
    """Filter a materialized DataFrame to the top log-scale count buckets within ``limit`` rows.

    Unlike a top-k query, this does not collect ``limit`` rows from every task onto a single node.
    """
    bucket_col = floor(4 * log2(count)).alias("level")
    remaining = limit
    for bucket, row_count in sorted(
        df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        remaining -= row_count
        if remaining < 0:
            return df.filter(bucket_col > bucket)
    return df


def uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a deterministic pseudorandom value strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / float(1 << 52)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that stays a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
