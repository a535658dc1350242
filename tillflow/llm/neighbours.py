"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Identical vectors are deduplicated into one point, so they are indexed and queried only once. Each
point is ranked on each curve by range partitioning. A query is compared with the points within a
window of ranks around its own on each curve; the candidates are then merged and reranked by exact
distance. See Liao, Lopez and Leutenegger, "High dimensional similarity search with space filling
curves" (2001).

The window is calibrated on the data. A sample of probe queries is answered by brute force, and the
smallest window that reaches the target recall is used. The window is small for structured vectors,
but covers a large part of the table for vectors that are mostly noise.
"""

from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillflow.llm.arrays import (
    Batches,
    group_batches_by_key,
    numbers,
    segment_ids,
    unpack_lists,
)
from tillflow.llm.frames import empty_dataframe, spread, stored
from tillflow.llm.hilbert import HilbertCurve
from tillflow.operators.ranking import running_total, top_k_per_group

# Points per curve block held in memory by a task, and queries compared with a block at a time.
BLOCK_POINTS, _QUERIES_AT_ONCE = 2048, 256

_CANDIDATE_SCHEMA = "query long, point long, vec_id long, score double"


class SearchResult(NamedTuple):
    """The ``neighbours`` found, the rank ``window`` used, and the ``recall`` measured on probes."""

    neighbours: DataFrame
    window: int
    recall: float


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return numbers(vectors.flatten()).astype(float).reshape(len(vectors), -1)


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    """Keep rows with an id and a finite, non-zero vector of the most common dimension."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = vectors.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    dim_counts = valid_df.groupBy(size("embedding").alias("length")).count()
    most_common_dim = dim_counts.agg(
        max_by("length", struct("count", "length"))
    ).first()[0]
    return valid_df.filter(size("embedding") == lit(most_common_dim)).select(
        col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        coalesce(is_query, lit(False)).alias("asks"),
    )


def _deduplicate_vectors(df: DataFrame, wanted: int) -> DataFrame:
    """Return one row per distinct vector, keeping only its smallest ``ids`` since they win ties."""
    smallest_ids = top_k_per_group(
        df.distinct(), wanted, ["embedding", "asks"], ["vec_id"]
    )
    return smallest_ids.groupBy("embedding").agg(
        F.min("vec_id").alias("point"),
        F.slice(sort_array(collect_set("vec_id")), 1, wanted).alias("ids"),
        F.max("asks").alias("asks"),
    )


def _sample_points(points: DataFrame, sample_size: int, seed: int) -> pa.RecordBatch:
    sampled = points.orderBy(xxhash64(lit(seed), "point")).limit(sample_size)
    return (
        sampled.select("point", "embedding").toArrow().combine_chunks().to_batches()[0]
    )


def _curve_keys(batches: Batches, curves: list[HilbertCurve]) -> Batches:
    for batch in batches:
        vectors = _to_matrix(batch["embedding"])
        for curve_id, curve in enumerate(curves):
            curve_columns = {
                "curve": np.full(len(batch), curve_id),
                "key": curve.keys(vectors),
            }
            yield pa.record_batch({"point": batch["point"], **curve_columns})


def _curve_ranks(
    points: DataFrame, curves: list[HilbertCurve], num_points: int
) -> DataFrame:
    keys = points.select("point", "embedding").mapInArrow(
        partial(_curve_keys, curves=curves), "point long, curve long, key long"
    )
    ranked = running_total(
        keys.withColumn("one", lit(1)), "one", ["curve", "key", "point"]
    )
    return ranked.select(
        "point", "curve", ((col("place") - 1) % num_points).alias("rank")
    )


def _find_nearest(
    queries: pa.RecordBatch,
    points: pa.RecordBatch,
    wanted: int,
    window: int | None = None,
) -> Batches:
    """Yield each query's nearest points, restricted to the rank window if one is given."""
    vectors = _to_matrix(points["embedding"])
    point_ids = numbers(points["point"])
    centroid = vectors.mean(axis=0)
    centred = vectors - centroid
    sq_norms = np.square(centred).sum(axis=1)
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        query_batch = queries.slice(start, _QUERIES_AT_ONCE)
        query_vectors = _to_matrix(query_batch["embedding"])
        scale = np.square(query_vectors - centroid).sum(axis=1)[:, None] + sq_norms
        approx_sq_dist = scale - 2 * (query_vectors - centroid) @ centred.T
        if window is not None:
            gaps = np.abs(
                numbers(query_batch["rank"])[:, None] - numbers(points["rank"])
            )
            approx_sq_dist[gaps > window] = np.inf
        # The matrix product only shortlists candidates, with a tolerance for its rounding errors.
        kth = min(wanted, len(points)) - 1
        bound = np.partition(approx_sq_dist + 1e-12 * scale, kth, axis=1)[:, kth, None]
        query_idx, point_idx = np.nonzero(
            (approx_sq_dist - 1e-12 * scale <= bound) & (approx_sq_dist < np.inf)
        )
        score = np.sqrt(
            np.square(query_vectors[query_idx] - vectors[point_idx]).sum(axis=1)
        )
        order = np.lexsort((point_ids[point_idx], score, query_idx))
        order = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < wanted
        ]
        ids, offsets = unpack_lists(points["ids"].take(point_idx[order]))
        order = order[segment_ids(np.diff(offsets))]
        columns = [
            query_batch["point"].take(query_idx[order]),
            point_ids[point_idx[order]],
            ids,
            score[order],
        ]
        yield pa.record_batch(columns, ["query", "point", "vec_id", "score"])


def _brute_force(batches: Batches, probes: pa.RecordBatch, wanted: int) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_POINTS):
            yield from _find_nearest(probes, batch.slice(start, BLOCK_POINTS), wanted)


def _rank_gaps(
    points: DataFrame, ranks: DataFrame, probes: pa.RecordBatch, wanted: int
) -> np.ndarray:
    """Return the minimum rank gap across curves for each (probe, true neighbour) pair, sorted."""
    search = partial(_brute_force, probes=probes, wanted=wanted)
    candidates = spread(points).mapInArrow(search, _CANDIDATE_SCHEMA)
    ground_truth = top_k_per_group(
        candidates, wanted, ["query"], ["score", "vec_id"]
    ).filter("vec_id <> query")
    endpoints = explode(array("query", "point")).alias("point")
    pair_ranks = ranks.join(
        broadcast(ground_truth.select("query", "vec_id", endpoints)), "point"
    )
    gaps = pair_ranks.groupBy("query", "vec_id", "curve").agg(
        (F.max("rank") - F.min("rank")).alias("gap")
    )
    return np.sort(
        gaps.groupBy("query", "vec_id").agg(F.min("gap")).toArrow().column(2).to_numpy()
    )


def _search_blocks(batches: Batches, wanted: int, window: int) -> Batches:
    """Buffer each block's points, then stream its queries. Points must sort before queries."""
    for group in group_batches_by_key(batches, "curve", "block", "visiting"):
        first_batch = next(group)
        if not first_batch["visiting"][0].as_py():
            points = pa.concat_batches([first_batch, *group])
            continue
        yield from _find_nearest(first_batch, points, wanted, window)
        for batch in group:
            yield from _find_nearest(batch, points, wanted, window)


def _search_windows(
    ranked_points: DataFrame, num_points: int, wanted: int, window: int
) -> DataFrame:
    def get_block_id(rank: Column) -> Column:
        return floor(least(greatest(rank, lit(0)), lit(num_points - 1)) / BLOCK_POINTS)

    def assign_block(block_id: Column, is_query: bool) -> Column:
        return struct(block_id.alias("block"), lit(is_query).alias("visiting"))

    rank = col("rank")
    sort_cols = ["curve", "block", "visiting"]
    window_blocks = sequence(get_block_id(rank - window), get_block_id(rank + window))
    index_block = array(assign_block(get_block_id(rank), False))
    assignments = when(
        col("asks"),
        concat(index_block, transform(window_blocks, lambda x: assign_block(x, True))),
    )
    return (
        ranked_points.select("*", inline(assignments.otherwise(index_block)))
        .repartition("curve", "block")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_search_blocks, wanted=wanted, window=window), _CANDIDATE_SCHEMA
        )
    )


def _merge_neighbours(
    vectors: DataFrame, points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Merge each point's candidates across curves and return the top ``k`` for each query id."""
    merged = candidates.groupBy("query", "vec_id").agg(F.min("score").alias("score"))
    top_candidates = stored(
        top_k_per_group(merged, k + 1, ["query"], ["score", "vec_id"])
    )
    queries = (
        vectors.filter("asks")
        .select(col("vec_id").alias("query_id"), "embedding")
        .distinct()
    )
    query_points = queries.join(
        points.filter("asks").select("embedding", "point"), "embedding"
    )
    pairs = query_points.join(
        top_candidates,
        (col("point") == col("query")) & (col("query_id") != col("vec_id")),
    )
    ranked = top_k_per_group(pairs, k, ["query_id"], ["score", "vec_id"])
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    curves: int = 8,
    recall: float = 0.97,
    probes: int = 256,
    sample_size: int = 4096,
    seed: int = 0,
) -> SearchResult:
    """Find the ``k`` nearest other rows for each query in ``vectors`` (``vec_id``, ``embedding``).

    The neighbours have columns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id. Curve cells are fitted on at
    most ``sample_size`` vectors, and the window is calibrated on at most ``probes`` queries to reach
    ``recall``. Every row is indexed. If there are fewer than ``k`` other rows, all are returned.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, contain a null or
    non-finite value, or differ from the most common dimension. Duplicate rows count once.
    """
    if k < 1 or curves < 1 or not 0 < recall <= 1:
        raise ValueError("k and curves must be at least 1, and recall in (0, 1]")
    valid_df = _filter_valid_vectors(vectors, is_query)
    points = stored(_deduplicate_vectors(valid_df, k + 1))
    num_points, num_queries = points.agg(count("*"), count_if("asks")).first()
    if not num_queries:
        return SearchResult(
            _merge_neighbours(
                valid_df,
                points,
                empty_dataframe(vectors.sparkSession, _CANDIDATE_SCHEMA),
                k,
            ),
            0,
            1.0,
        )

    sample = _to_matrix(_sample_points(points, sample_size, seed)["embedding"])
    rng = np.random.default_rng(seed)
    ranks = stored(
        _curve_ranks(
            points, [HilbertCurve.fit(sample, rng) for _ in range(curves)], num_points
        )
    )
    gaps = _rank_gaps(
        points, ranks, _sample_points(points.filter("asks"), probes, seed), k + 1
    )
    window = int(gaps[: ceil(recall * len(gaps))].max(initial=k))
    measured_recall = float(np.mean(gaps <= window)) if len(gaps) else 1.0
    candidates = _search_windows(ranks.join(points, "point"), num_points, k + 1, window)
    return SearchResult(
        _merge_neighbours(valid_df, points, candidates, k), window, measured_recall
    )
