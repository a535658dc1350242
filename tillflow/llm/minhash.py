"""Shingle sets, MinHash signatures and pairwise set intersection sizes."""

from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import (
    bounded_slices,
    distinct,
    is_run_start,
    lengths_to_offsets,
    segment_ids,
    mix64,
)
from tillflow.llm.words import ngram_hashes, split_words

# Chunk sizes, kept small enough to fit in the CPU cache.
_CACHED_SHINGLES = 1 << 15
_LISTS_AT_ONCE = 1 << 12


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text with fewer words becomes a single shingle. A text with no words yields an empty set.
    """
    words = split_words(texts)
    hashes = words.hashes()
    shingles = mix64(ngram_hashes(hashes, width))
    return [
        (
            distinct(shingles[start : stop - width + 1])
            if stop - start >= width
            else mix64(ngram_hashes(hashes[start:stop], max(stop - start, 1)))
        )
        for start, stop in pairwise(words.offsets.tolist())
    ]


def minhash_signatures(sets: list[np.ndarray], n_coords: int, seed: int) -> np.ndarray:
    """Return one token per set and coordinate: a hash of the coordinate and its MinHash value.

    Two sets have the same token with a probability equal to their Jaccard similarity. The tokens
    of an empty set are not meaningful.
    """
    permutations = (
        np.random.default_rng(seed).integers(0, 1 << 64, n_coords, np.uint64) | 1
    )
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    min_hashes = np.zeros((len(sets), n_coords), np.uint64)
    for chunk in bounded_slices(sizes[non_empty], _CACHED_SHINGLES):
        rows = non_empty[chunk]
        values, starts = (
            np.concatenate([sets[row] for row in rows]),
            lengths_to_offsets(sizes[rows])[:-1],
        )
        min_hashes[rows] = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in permutations
            ],
            1,
        )
    return mix64(min_hashes + permutations)


def required_matches(n_coords: int, similarity: float, miss_rate: float) -> int:
    """Return the highest match threshold that meets ``miss_rate`` at ``similarity``, at least 1."""
    binomial_pmf = (
        comb(n_coords, k) * similarity**k * (1 - similarity) ** (n_coords - k)
        for k in range(n_coords)
    )
    return max(1, sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)))


def pairwise_intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of concatenated sets using an inverted index.

    Posting lists with a single entry are skipped, so the diagonal is not meaningful.
    """
    order = np.argsort(values)
    is_list_start = is_run_start(values[order])
    shared = ~(is_list_start & np.append(is_list_start[1:], True))
    set_ids = segment_ids(sizes)[order[shared]]
    list_ids = np.cumsum(is_list_start[shared]) - 1
    n_lists = list_ids[-1] + 1 if len(list_ids) else 0
    counts = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_lists, _LISTS_AT_ONCE):
        chunk = slice(*np.searchsorted(list_ids, [start, start + _LISTS_AT_ONCE]))
        incidence = np.zeros(
            (len(sizes), min(n_lists - start, _LISTS_AT_ONCE)), np.float32
        )
        incidence[set_ids[chunk], list_ids[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
