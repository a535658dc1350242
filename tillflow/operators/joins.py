"""Joins between a large, possibly skewed DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, struct

from tillflow.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.tillflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# After isolating this many hot keys, no remaining key accounts for much more than 0.1% of the rows.
HOT_KEYS = 1000

# Fraction of rows sampled to detect hot keys. It affects the query plan, never the result.
HOT_KEY_SAMPLE_FRACTION = 0.01

_BYTES_PER_VALUE = 16


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast size limit in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the measured, uncompressed size of ``df`` is within the broadcast limit."""
    limit = broadcast_limit(df.sparkSession)
    row_bytes = " + ".join(
        f"{_BYTES_PER_VALUE}L + coalesce(octet_length(string(`{name}`)), 0)"
        for name in df.columns
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= limit


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a skew-tolerant ``df.join(lookup, key, how)`` for an inner, left, semi or anti join.

    The lookup table is broadcast if it fits the limit. Otherwise hot keys are joined separately to
    their subset of it, broadcast if possible, and the remaining rows use a shuffle join. Both inputs
    are read more than once and should be materialized. For a composite key, pass a struct column.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)

    sampled_keys = df.select(col(key).alias("_hot")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    top_keys = (
        sampled_keys.groupBy("_hot").count().orderBy(desc("count")).limit(HOT_KEYS)
    )
    hot_keys = broadcast(materialize(top_keys.select("_hot")))
    is_hot = col(key).eqNullSafe(col("_hot"))

    hot_lookup = materialize(lookup.join(hot_keys, is_hot, "left_semi"))
    if fits_broadcast(hot_lookup):
        hot_lookup = broadcast(hot_lookup)
    hot_joined = df.join(hot_keys, is_hot, "left_semi").join(hot_lookup, key, how)
    rest_joined = df.join(hot_keys, is_hot, "left_anti").join(lookup, key, how)
    return hot_joined.unionByName(rest_joined)


def null_safe_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner ``lookup_join`` on multiple columns using null-safe equality."""
    key = struct(*keys)
    keyed_lookup = lookup.withColumn("_key", key).drop(*keys)
    return lookup_join(df.withColumn("_key", key), keyed_lookup, "_key").drop("_key")
