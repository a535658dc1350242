"""Suffix and LCP array construction for a single byte shard, and merging of sorted runs."""

from collections import deque
from collections.abc import Iterable

import numpy as np

from tillflow.llm.arrays import is_run_start

WORD_BYTES = 8

# Kasai's algorithm is vectorized over lanes of this many text positions, processed in lockstep.
_LANE = 64


def words_at(data: np.ndarray, byte_order: str = "<", padding: int = 0) -> np.ndarray:
    """Read a uint64 at each byte offset, after appending ``padding`` zero bytes."""
    padded = np.concatenate([data, np.zeros(padding, np.uint8)])
    count = len(padded) - WORD_BYTES + 1
    return np.ndarray(count, f"{byte_order}u8", padded, strides=(1,)).astype(np.uint64)


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse (the rank of each suffix).

    Uses prefix doubling from Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes are
    grouped by their first ``depth`` bytes. Each iteration sorts only the groups that still have
    ties, by the rank of the suffix ``depth`` bytes ahead, which doubles the sorted depth.
    """
    size = len(text)
    order = np.empty(size, np.int32)
    rank = np.empty(size + WORD_BYTES, np.int32)
    # Negative sentinel ranks sort a shorter suffix before a longer one that continues with zeros.
    rank[size:] = -1 - np.arange(WORD_BYTES)
    slots = suffixes = np.arange(size, dtype=np.int32)
    keys = words_at(text, ">", WORD_BYTES - 1)
    depth = WORD_BYTES
    while len(slots):
        sort_indices = np.argsort(keys)
        order[slots] = suffixes = suffixes[sort_indices]
        is_group_start = is_run_start(keys[sort_indices])
        rank[suffixes] = group = np.maximum.accumulate(slots * is_group_start)
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = (group[unsorted].astype(np.int64) << 32) + rank[suffixes + depth]
        depth *= 2
    return order, rank[:size]


def lcp_array(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at ``limit``.

    Follows Kasai et al., "Linear-time longest-common-prefix computation" (2001). In text order, the
    LCP drops by at most one byte per position, so each comparison resumes from that lower bound.
    """
    size = len(text)
    words = words_at(text, "<", WORD_BYTES)
    predecessors = np.empty(size, np.int32)
    lcp = np.empty(size, np.int32)
    predecessors[order] = np.append(size, order[:-1])[:size]
    lane_lcp = np.zeros(-(-size // _LANE), np.int64)
    for step in range(min(_LANE, size)):
        starts = np.arange(step, size, _LANE)
        prev_starts = predecessors[step::_LANE]
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        lane_lcp = np.clip(lane_lcp[: len(starts)] - 1, 0, max_lcp)
        lanes = np.arange(len(starts))
        while len(lanes):
            matched = lane_lcp[lanes]
            difference = (
                words[starts[lanes] + matched] ^ words[prev_starts[lanes] + matched]
            )
            matched += np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
            lane_lcp[lanes] = matched
            lanes = lanes[(difference == 0) & (matched < max_lcp[lanes])]
        lcp[step::_LANE] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return lcp[order]


def shared_entries(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Return the records whose ``key`` appears in more than one run.

    Each run must have unique, ascending keys. Runs are merged pairwise, using binary search to find
    the insertion point of each record in the right-hand run.
    """
    queue = deque(runs)
    duplicates = [queue[0][:0]]
    while len(queue) > 1:
        left, right = queue.popleft(), queue.popleft()
        positions = np.searchsorted(left["key"], right["key"])
        is_match = left["key"][np.minimum(positions, len(left) - 1)] == right["key"]
        if is_match.any():
            duplicates += [left[positions[is_match]], right[is_match]]
        queue.append(np.insert(left, positions[~is_match], right[~is_match]))
    return np.concatenate(duplicates)
