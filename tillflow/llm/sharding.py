"""Partition documents into shards of roughly equal byte size using sampled splitters.

A document's key is the hash of its text followed by the hash of its id, so key order is a
deterministic shuffle in which identical texts are adjacent. Keys are sampled in proportion to size,
and the sample's quantiles split the key space into many more ranges than there are shards. Range
sizes are computed exactly; oversized ranges are resampled and subdivided. Consecutive ranges then
form the shards. Row numbers are assigned per range, so no task ever holds a whole shard.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    lpad,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from tillflow.llm.frames import (
    constant_array,
    drop_null_ids,
    unique_column_name,
    stored,
    uniform,
    text_or_empty,
)

RANGES_PER_SHARD = 128
RANGE_BYTES = 256 << 20
SAMPLES_PER_RANGE = 16

# Bounds the sample size and the splitters in the query plan. Past this limit, ranges get larger.
MAX_RANGES = 1 << 16

# A range is oversized when it exceeds this multiple of the target size.
MAX_RANGE_LOAD_FACTOR = 1.5

_HASH_DIGITS = 16


def _size() -> Column:
    return octet_length(text_or_empty()).cast("long") + 1


def _key(seed: int) -> Column:
    hashes = (xxhash64(lit(seed), part) for part in (text_or_empty(), col("doc_id")))
    return concat(*(lpad(F.hex(part), _HASH_DIGITS, "0") for part in hashes))


def _with_range_id(
    df: DataFrame, key: str, splitters: Sequence[str], output_col: str
) -> DataFrame:
    """Add a range id column: the number of splitters <= the key, found by binary search.

    The search is a single expression, so the query plan embeds the splitters once, not per step.
    """
    splitter_array = constant_array(splitters, "string")
    strides = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            get(splitter_array, next_index - 1) <= col(key), next_index
        ).otherwise(index)

    return df.withColumn(
        output_col, aggregate(constant_array(strides, "int"), lit(0), advance)
    )


def _sample_keys(keys: DataFrame, bytes_per_sample: float, seed: int) -> DataFrame:
    """Sample about one key per ``bytes_per_sample``; ``size`` is the bytes each key represents."""
    sampled = keys.filter(uniform(seed, "key") * bytes_per_sample < col("size"))
    return sampled.groupBy("key").agg(
        F.sum(greatest("size", lit(bytes_per_sample))).alias("size")
    )


def _choose_splitters(
    sample: Sequence[Row], range_bytes: float, max_group_bytes: float
) -> Iterator[str]:
    """Yield splitters for a sorted sample. Only oversized groups of identical texts are split."""
    group_bytes = Counter()
    for row in sample:
        group_bytes[row.key[:_HASH_DIGITS]] += row.size
    current_bytes = 0.0
    for row in sample:
        if current_bytes and current_bytes + row.size > range_bytes:
            text_hash = row.key[:_HASH_DIGITS]
            yield row.key if group_bytes[text_hash] > max_group_bytes else text_hash
            current_bytes = 0.0
        current_bytes += row.size


def _collect_range_stats(keys: DataFrame, splitters: Sequence[str]) -> list[Row]:
    """Collect the exact size, row count and min/max keys of each non-empty range, in key order."""
    ranges = _with_range_id(keys, "key", splitters, "range").groupBy("range")
    range_stats = ranges.agg(
        F.sum("size").alias("bytes"),
        count("*").alias("rows"),
        F.min("key").alias("first"),
        F.max("key").alias("last"),
    )
    return sorted(range_stats.collect())


def _is_splittable(stats: Row, max_group_bytes: float) -> bool:
    prefix_length = None if stats.bytes > max_group_bytes else _HASH_DIGITS
    return stats.first[:prefix_length] != stats.last[:prefix_length]


def _split_key_ranges(
    keys: DataFrame, num_shards: int, group_share: float, seed: int
) -> tuple[list[str], list[Row]]:
    """Subdivide oversized key ranges while possible; return the splitters and range statistics."""
    splitters, range_stats = [], _collect_range_stats(keys, [])
    total_bytes = sum(stats.bytes for stats in range_stats)
    num_ranges = min(
        max(num_shards * RANGES_PER_SHARD, total_bytes // RANGE_BYTES),
        max(MAX_RANGES, 8 * num_shards),
    )
    range_bytes = total_bytes / num_ranges
    max_group_bytes = group_share * total_bytes / num_shards
    while oversized := {
        stats.range
        for stats in range_stats
        if stats.bytes > MAX_RANGE_LOAD_FACTOR * range_bytes
        and _is_splittable(stats, max_group_bytes)
    }:
        sampled_keys = _sample_keys(
            keys, range_bytes / SAMPLES_PER_RANGE, seed + len(splitters)
        )
        sample = sorted(
            _with_range_id(sampled_keys, "key", splitters, "range").collect()
        )
        new_splitters = {
            splitter
            for range_id, rows in groupby(sample, lambda row: row.range)
            if range_id in oversized
            for splitter in _choose_splitters(
                list(rows), range_bytes / MAX_RANGE_LOAD_FACTOR, max_group_bytes
            )
        }
        if new_splitters <= set(splitters):
            break
        splitters = sorted(new_splitters.union(splitters))
        range_stats = _collect_range_stats(keys, splitters)
    return splitters, range_stats


def assign_shards(
    docs: DataFrame, num_shards: int, group_share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns to the documents.

    The size is the text's UTF-8 byte length plus one, so a null or empty text has size 1. Slots are
    contiguous from 0 in each shard. Identical texts stay in one shard unless together they exceed
    ``group_share`` of a shard. Documents are never split, so one larger than a shard leaves other
    shards undersized. Duplicate rows get consecutive slots, and rows with a null id are dropped.
    The result depends only on the rows and the seed, not on the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    docs = drop_null_ids(docs)
    keys = stored(docs.select(_key(seed).alias("key"), _size().alias("size")))
    splitters, range_stats = _split_key_ranges(keys, num_shards, group_share, seed)

    range_to_shard = [0] * (len(splitters) + 1)
    slot_offsets = [0] * (len(splitters) + 1)
    total_bytes = sum(stats.bytes for stats in range_stats)
    byte_offset = 0
    row_counts = Counter()
    for stats in range_stats:
        shard = (2 * byte_offset + stats.bytes) * num_shards // (2 * total_bytes)
        range_to_shard[stats.range], slot_offsets[stats.range] = (
            shard,
            row_counts[shard],
        )
        byte_offset += stats.bytes
        row_counts[shard] += stats.rows

    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    keyed = _with_range_id(
        docs.withColumns({key_col: _key(seed), "size": _size()}),
        key_col,
        splitters,
        range_col,
    )
    row_index = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id")) - 1
    )
    shard_columns = {
        "shard": get(constant_array(range_to_shard, "int"), col(range_col)),
        "slot": get(constant_array(slot_offsets, "long"), col(range_col)) + row_index,
    }
    return keyed.withColumns(shard_columns).drop(key_col, range_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded documents to a new directory as Parquet, partitioned by shard.

    Multiple tasks write to each shard, and every file is sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
