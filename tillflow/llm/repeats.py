"""Exact substring deduplication with per-shard suffix arrays.

A window is a substring of ``min_length`` bytes. Comparing all pairs of shards would be quadratic,
so windows are first partitioned by their anchor (minimizer), the smallest hash of any short
substring inside them. Identical windows have the same anchor, so no duplicates are missed:

1. Consecutive windows with the same anchor form a segment. A segment whose anchor occurs only once
   in the corpus contains no duplicates and is filtered out.
2. The remaining segments are range-partitioned by anchor and split into shards of bounded size.
   Each shard's suffix array and LCP array identify the duplicate windows within it.
3. Only a shard's first and last anchor can extend into other shards; a very frequent anchor spans
   many. Their distinct windows are emitted as sorted runs of 128-bit digests, which are merged
   across shards by binary search.

See Lee et al., "Deduplicating training data makes language models better" (2022), and Schleimer et
al., "Winnowing" (2003).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from tillflow.llm.arrays import (
    Batches,
    blocks,
    distinct,
    is_run_start,
    group_batches_by_key,
    numbers,
    lengths_to_offsets,
    segment_ids,
    pack_bytes,
    ragged_range,
    mix64,
    unpack_bytes,
)
from tillflow.llm.frames import (
    drop_null_ids,
    unique_column_name,
    spread,
    stored,
    select_texts,
    text_or_empty,
)
from tillflow.llm.suffix_arrays import (
    WORD_BYTES,
    lcp_array,
    shared_entries,
    suffix_array,
    words_at,
)

SHARD_BYTES = 1 << 20

# Approximate windows per merge bucket in the worst case, where all are merged across shards.
MERGE_WINDOWS = 1 << 21

# Anchors are computed for this many windows at a time so that the arrays fit in the CPU cache.
_CHUNK_WINDOWS = 1 << 15

_RUN_ENTRY = np.dtype([("key", "S16"), ("doc_id", "<i8"), ("start", "<i4")])
_SPAN_SCHEMA = "doc_id long, start long, end long"


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


def _chunk_anchors(data: np.ndarray, start: int, length: int) -> tuple[np.ndarray, ...]:
    """Return the offsets where a chunk's anchor changes, the new anchors, and which ones recur."""
    hashes = mix64(words_at(data[start : start + _CHUNK_WINDOWS + length - 1]))
    ngram_bytes = WORD_BYTES
    while 6 * ngram_bytes <= length:
        hashes = (
            hashes[:-ngram_bytes] * np.uint64(0x9E3779B97F4A7C15 + 2 * ngram_bytes)
            + hashes[ngram_bytes:]
        )
        ngram_bytes *= 2
    num_ngrams = length - ngram_bytes + 1
    anchors = _sliding_reduce(np.minimum, hashes, num_ngrams)
    changes = np.flatnonzero(is_run_start(anchors))
    # In periodic text, a segment contains its anchor several times and may repeat within itself.
    selected = np.sort(
        hashes[
            hashes
            == _sliding_reduce(np.maximum, np.pad(anchors, num_ngrams - 1), num_ngrams)
        ]
    )
    is_repeated = np.isin(anchors[changes], selected[~is_run_start(selected)])
    return start + changes, anchors[changes], is_repeated


def _anchored_segments(batches: Batches, length: int) -> Batches:
    for block in blocks(batches, "text"):
        data, offsets = unpack_bytes(block["text"])
        chunk_starts = range(0, len(data) - length + 1, _CHUNK_WINDOWS)
        if not chunk_starts:
            continue
        chunks = (_chunk_anchors(data, start, length) for start in chunk_starts)
        changes, anchors, is_repeated = map(np.concatenate, zip(*chunks))

        windows_end = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        boundaries = distinct(np.concatenate([changes, offsets, windows_end]))
        doc_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        valid_idx = np.flatnonzero(boundaries[:-1] < windows_end[doc_idx])
        anchor_idx = np.searchsorted(changes, boundaries[valid_idx], "right") - 1
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx[valid_idx]),
                "start": (boundaries[valid_idx] - offsets[doc_idx[valid_idx]]).astype(
                    np.int32
                ),
                "length": (np.diff(boundaries)[valid_idx] + length - 1).astype(
                    np.int32
                ),
                "anchor": anchors[anchor_idx].view(np.int64),
                "twice": is_repeated[anchor_idx],
            }
        )


def _candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the location, anchor and bytes of each segment whose anchor occurs more than once."""
    schema = "doc_id long, start int, length int, anchor long, twice boolean"
    segments = stored(
        spread(texts).mapInArrow(partial(_anchored_segments, length=length), schema)
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + col("twice").cast("int")).alias("times")
    )
    repeated_anchors = stored(anchor_counts.filter("times > 1").select("anchor"))
    candidates = segments.join(repeated_anchors, "anchor", "left_semi")
    segments_by_doc = candidates.groupBy("doc_id").agg(
        collect_set(struct("start", "length", "anchor")).alias("places")
    )
    encoded = texts.select("doc_id", col("text").cast("binary").alias("bytes"))
    segment_bytes = substring("bytes", col("start") + 1, col("length")).alias("bytes")
    exploded = encoded.join(segments_by_doc, "doc_id").select(
        "doc_id", "bytes", inline(sort_array("places"))
    )
    return exploded.select("anchor", "doc_id", "start", segment_bytes)


def _to_result_batches(
    spans: dict[str, np.ndarray], runs: dict[str, pa.Array]
) -> Batches:
    """Union a shard's spans and runs, filling the missing columns with nulls."""
    combined = pa.concat_tables(
        [pa.table(spans), pa.table(runs)], promote_options="default"
    )
    yield from combined.to_batches()


def _partition_runs(entries: np.ndarray, merges: int) -> dict[str, pa.Array]:
    """Sort entries by key and split them into one run per key range."""
    entries = entries[np.argsort(entries["key"])]
    key_prefixes = (
        np.ascontiguousarray(entries["key"]).view(">u4")[::4].astype(np.int64)
    )
    bucket_ids = key_prefixes * merges >> 32
    starts = np.flatnonzero(is_run_start(bucket_ids))
    return {
        "merge": bucket_ids[starts],
        "run": pack_bytes(entries, np.append(starts, len(entries))),
    }


def _search_shard(shard: pa.RecordBatch, length: int, merges: int) -> Batches:
    """Return a shard's duplicate spans, and runs of windows that may recur in other shards."""
    anchor, doc_id, start = (
        numbers(shard[name]) for name in ("anchor", "doc_id", "start")
    )
    # Identical segments are adjacent. Deduplicate them and weight each by its number of copies.
    is_first = np.append(
        True, numbers(pc.not_equal(shard["bytes"][1:], shard["bytes"][:-1]))
    )
    first_row = np.flatnonzero(is_first)
    copy_counts = np.diff(first_row, append=len(shard))
    text, offsets = unpack_bytes(shard["bytes"].filter(is_first))

    order, rank = suffix_array(text)
    suffix_class = np.cumsum(lcp_array(text, order, length) < length)
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    position = ragged_range(offsets[:-1], window_counts)
    segment = segment_ids(window_counts)
    offset = position - offsets[segment]
    window_class = suffix_class[rank[position]]
    is_duplicate = np.bincount(window_class, copy_counts[segment])[window_class] > 1

    span_idx = np.flatnonzero(is_run_start(segment, is_duplicate))
    span_lengths = (
        np.diff(span_idx, append=len(is_duplicate))[is_duplicate[span_idx]] + length - 1
    )
    span_idx = span_idx[is_duplicate[span_idx]]
    span_counts = copy_counts[segment[span_idx]]
    rows = ragged_range(first_row[segment[span_idx]], span_counts)
    span_starts = start[rows] + np.repeat(offset[span_idx], span_counts)
    spans = {
        "doc_id": doc_id[rows],
        "start": span_starts,
        "end": span_starts + np.repeat(span_lengths, span_counts),
    }

    boundary_segments = np.flatnonzero(np.isin(anchor[first_row], anchor[[0, -1]]))
    boundary_windows = ragged_range(
        lengths_to_offsets(window_counts)[boundary_segments],
        window_counts[boundary_segments],
    )
    boundary_windows = boundary_windows[
        np.unique(window_class[boundary_windows], return_index=True)[1]
    ]
    entries = np.empty(len(boundary_windows), _RUN_ENTRY)
    buffer = memoryview(text)
    entries["key"] = [
        xxhash.xxh3_128_digest(buffer[pos : pos + length])
        for pos in position[boundary_windows]
    ]
    entries["doc_id"] = doc_id[first_row[segment[boundary_windows]]]
    entries["start"] = (
        start[first_row[segment[boundary_windows]]] + offset[boundary_windows]
    )
    return _to_result_batches(spans, _partition_runs(entries, merges))


def _search_shards(
    batches: Batches, length: int, shard_bytes: int, merges: int
) -> Batches:
    for shard in blocks(batches, "bytes", shard_bytes):
        yield from _search_shard(shard, length, merges)


def _merge_runs(batches: Batches, length: int) -> Batches:
    for group in group_batches_by_key(batches, "merge"):
        runs = (
            np.frombuffer(run, _RUN_ENTRY)
            for batch in group
            for run in batch["run"].to_pylist()
        )
        duplicates = shared_entries(runs)
        start = duplicates["start"].astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": duplicates["doc_id"].copy(),
                "start": start,
                "end": start + length,
            }
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_prev_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("detached", col("start") > max_prev_end)
        .withColumn("island", count_if("detached").over(doc_window))
        .groupBy("doc_id", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def repeated_spans(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return maximal spans (``doc_id``, ``start``, ``end``; UTF-8 bytes) of duplicate windows.

    A window is a duplicate if the same bytes occur at any other position in any document, even an
    overlapping one. Windows never cross documents. ``shard_bytes`` does not affect the result.
    """
    if min_length < WORD_BYTES:
        raise ValueError(f"min_length must be at least {WORD_BYTES}")
    candidates = stored(_candidate_segments(select_texts(docs), min_length))
    num_windows = (
        candidates.agg(F.sum(F.length("bytes") - min_length + 1)).first()[0] or 0
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merges = max(num_windows // MERGE_WINDOWS, 4 * num_partitions)

    sort_cols = ["anchor", "content", "doc_id", "start"]
    search = partial(
        _search_shards, length=min_length, shard_bytes=shard_bytes, merges=merges
    )
    shard_results = stored(
        candidates.withColumn("content", F.hash("bytes"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(search, f"{_SPAN_SCHEMA}, merge long, run binary")
    )
    intra_shard_spans = shard_results.filter("run IS NULL").select(
        "doc_id", "start", "end"
    )
    runs = shard_results.filter("run IS NOT NULL").select("merge", "run")
    partitioned_runs = runs.repartition("merge").sortWithinPartitions("merge")
    cross_shard_spans = partitioned_runs.mapInArrow(
        partial(_merge_runs, length=min_length), _SPAN_SCHEMA
    )
    return _merge_spans(intra_shard_spans.union(cross_shard_spans))


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside sorted spans, concatenating via hex as they may be invalid UTF-8."""
    starts = array_prepend(spans.end, lit(0).cast("long"))
    ends = array_append(spans.start, F.length(data).cast("long"))
    hex_chunks = zip_with(
        starts, ends, lambda start, end: F.hex(substring(data, start + 1, end - start))
    )
    return when(size(spans) > 0, unhex(array_join(hex_chunks, ""))).otherwise(data)


def remove_repeats(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add each document's duplicate spans as ``removed`` and its remaining bytes as ``kept``.

    Every occurrence of a duplicate in the input is removed, so identical texts and duplicate rows
    of at least ``min_length`` bytes all end up empty. A span boundary may split a multi-byte
    character. Nothing is removed from null, empty or short texts. Rows with a null id are dropped.
    """
    join_key = unique_column_name(docs, "owner")
    grouped_spans = repeated_spans(docs, min_length, shard_bytes).groupBy(
        col("doc_id").alias(join_key)
    )
    spans_by_doc = stored(
        grouped_spans.agg(
            sort_array(collect_list(struct("start", "end"))).alias("removed")
        )
    )
    encoded = (
        drop_null_ids(docs)
        .drop("removed")
        .withColumn("kept", text_or_empty().cast("binary"))
    )
    return (
        encoded.join(spans_by_doc, col("doc_id") == col(join_key), "left")
        .withColumn("removed", coalesce("removed", array()))
        .withColumn("kept", _bytes_outside_spans(col("kept"), col("removed")))
        .drop(join_key)
    )
