"""Null-safe deduplication within a table, against stored keys and across a stream."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    desc,
    expr,
    lit,
    row_number,
    xxhash64,
)

from tillflow.operators.joins import HOT_KEY_SAMPLE_FRACTION, HOT_KEYS, broadcast_limit

# Maximum Bloom filter size in 64-bit words, which bounds the broadcast. The false positive rate is
# about 2% at 30 million keys, and lower with fewer keys.
FILTER_WORDS = 1 << 22
_BYTES_PER_FILTER_WORD = 16

# Maximum number of copies of one row that a task generates at a time.
COPIES_PER_CHUNK = 100_000

# Target number of rows per task for full-row deduplication.
ROWS_PER_TASK = 1_000_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``, then the other columns, nulls last.

    Uses an aggregate instead of a window, so each task shuffles one candidate per key regardless of
    the number of duplicates. Streams cannot be ranked, so they keep the first row seen.
    """
    if df.isStreaming:
        return deduplicate_stream(df, keys)
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    if not sort_cols:
        return df.distinct()
    if len(sort_cols) == 1:
        return (
            df.groupBy(*keys)
            .agg(F.min(sort_cols[0]).alias(sort_cols[0]))
            .select(*df.columns)
        )
    fields = ", ".join(
        f"`{name}` IS NULL AS `_no_{name}`, `{name}`" for name in sort_cols
    )
    first_rows = df.groupBy(*keys).agg(expr(f"min(struct({fields})) AS _first"))
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def distinct_rows(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Drop duplicate rows. The input is read more than once, so it should be materialized.

    Equivalent to ``distinct``, which makes each task hold every distinct row it scans, uncompressed.
    This instead repartitions by row hash, scaling the partition count with the row count, and then
    compares full rows. Rows frequent enough to cause skew are deduplicated map-side first.
    """
    hashed = df.withColumn("_hash", xxhash64("*"))
    sample_counts = (
        hashed.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy("_hash").count()
    )
    frequent = sample_counts.filter(
        col("count") > HOT_KEY_SAMPLE_FRACTION * rows_per_task / 10
    )
    hot_hashes = frequent.orderBy(desc("count")).limit(HOT_KEYS).collect()
    is_hot = col("_hash").isin([row["_hash"] for row in hot_hashes])

    num_partitions = max(math.ceil(df.count() / rows_per_task), 1)
    window = Window.partitionBy("_hash", *df.columns).orderBy("_hash")
    repartitioned = hashed.filter(~is_hot).repartition(num_partitions, "_hash")
    deduped = repartitioned.withColumn("_copy", row_number().over(window)).filter(
        "_copy = 1"
    )
    return deduped.drop("_copy").union(hashed.filter(is_hot).distinct()).drop("_hash")


def _bloom_filter_position(keys: Sequence[str], num_words: int) -> tuple[str, str]:
    """Return SQL for a key's word index and four-bit mask in a blocked Bloom filter."""
    digest = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    bits = (
        f"shiftleft(1L, int(shiftright({digest}, {shift}) & 63))"
        for shift in (32, 38, 44, 50)
    )
    return f"pmod({digest}, {num_words})", f"({' | '.join(bits)})"


def bloom_prefilter(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``wanted``, plus false positives, without shuffling ``df``.

    A size-bounded Bloom filter drops rows during the scan, ahead of an exact join.
    """
    max_words = broadcast_limit(df.sparkSession) // _BYTES_PER_FILTER_WORD
    word, mask = _bloom_filter_position(keys, max(min(FILTER_WORDS, max_words), 1))
    bloom = wanted.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or({mask}) AS _set")
    )
    might_contain = expr(f"_word = {word} AND _set & {mask} = {mask}")
    return df.join(broadcast(bloom), might_contain, "left_semi")


def without_known_keys(
    df: DataFrame, known: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``known``, which may be much larger than ``df``.

    Only known keys that pass a Bloom filter enter the exact anti-join. ``df`` is read twice.
    """
    candidates = bloom_prefilter(known.select(*keys), df, keys).toDF(
        *(f"_known_{key}" for key in keys)
    )
    join_condition = " AND ".join(f"`{key}` <=> `_known_{key}`" for key in keys)
    return df.join(candidates, expr(join_condition), "left_anti")


def _signed_union(added: DataFrame, removed: DataFrame) -> DataFrame:
    return added.withColumn("_n", lit(1)).unionByName(removed.withColumn("_n", lit(-1)))


def differing_groups(left: DataFrame, right: DataFrame, group: str) -> DataFrame:
    """Return the ``group`` values whose rows or duplicate counts differ between two tables.

    Groups are compared by row count and a 64-bit checksum, so only aggregates are shuffled.
    """
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in left.columns)
    hashed = _signed_union(left, right).withColumn(
        "_hash", expr(f"xxhash64({hash_args})")
    )
    # Sum the hash in four 16-bit slices to avoid overflow.
    terms = [
        "_n",
        *(f"_n * (shiftright(_hash, {shift}) & 65535)" for shift in (0, 16, 32, 48)),
    ]
    differs = expr(" OR ".join(f"sum({term}) <> 0" for term in terms))
    return (
        hashed.groupBy(group)
        .agg(differs.alias("_differs"))
        .filter("_differs")
        .select(group)
    )


def missing_rows(
    incoming: DataFrame, held: DataFrame, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Return the multiset difference of ``incoming`` minus ``held``.

    Equivalent to ``exceptAll``, which builds all copies of a row in a single task's memory.
    This instead splits heavily duplicated rows into chunks distributed across the cluster.
    """
    columns = incoming.columns
    net_counts = (
        _signed_union(incoming, held).groupBy(*columns).agg(F.sum("_n").alias("_owed"))
    )
    # The chunk rows are tiny, so Spark would coalesce them without an explicit partition count.
    num_partitions = incoming.sparkSession.sparkContext.defaultParallelism
    chunks = (
        net_counts.filter(f"_owed > {chunk}")
        .withColumn("_done", expr(f"explode(sequence(0L, _owed - 1, {chunk}L))"))
        .repartition(num_partitions, *columns, "_done")
        .select(*columns, expr(f"least(_owed - _done, {chunk}) AS _owed"))
    )
    missing = net_counts.filter(f"_owed BETWEEN 1 AND {chunk}").union(chunks)
    return missing.withColumn("_copy", expr("explode(sequence(1L, _owed))")).select(
        *columns
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], watermark: tuple[str, str] | None = None
) -> DataFrame:
    """Emit one row per key, tracking seen keys in Spark's state store.

    State is kept indefinitely unless ``watermark`` gives a timestamp column and a delay, such as
    ``("msg_time", "1 hour")``; rows behind the watermark are dropped. Spark keeps an arbitrary row
    per key within a micro-batch, so use this for streams whose duplicates are exact copies.
    """
    if watermark is None:
        return stream.dropDuplicates(list(keys))
    time_column, delay = watermark
    # Watermarks need a timezone-aware timestamp. Treat local time as UTC to avoid DST shifts.
    event_time = concat(col(time_column).cast("string"), lit("Z")).cast("timestamp")
    watermarked = stream.withColumn("_instant", event_time).withWatermark(
        "_instant", delay
    )
    return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop("_instant")
