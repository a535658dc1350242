"""Banded Smith-Waterman alignment, vectorized over pairs of word sequences."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def find_best_alignments(
    patterns: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's best local alignment score and exclusive end index in the window.

    Word ``i`` of a pattern can align with words ``i`` to ``i + band - 1`` of its window, where
    ``band`` is the difference in their widths plus one. The inputs must use different padding.
    """
    patterns = np.ascontiguousarray(patterns.T)
    windows = np.ascontiguousarray(windows.T)
    band = len(windows) - len(patterns) + 1
    num_pairs = windows.shape[1]
    gap_costs = (-GAP * np.arange(band, dtype=np.int16))[:, None]
    prev_row = np.zeros((band + 1, num_pairs), np.int16)
    best_scores = np.zeros(num_pairs, np.int16)
    best_ends = np.zeros(num_pairs, np.int64)
    for row, word in enumerate(patterns):
        match_scores = np.where(
            windows[row : row + band] == word, np.int16(MATCH), np.int16(MISMATCH)
        )
        scores = np.maximum(
            np.maximum(prev_row[:-1] + match_scores, prev_row[1:] + GAP), 0
        )
        # Horizontal gaps reduce to a cumulative maximum after offsetting the linear gap penalty.
        prev_row[:-1] = scores = np.maximum.accumulate(scores + gap_costs) - gap_costs
        improved = np.flatnonzero(scores.max(axis=0) > best_scores)
        best_scores[improved] = scores[:, improved].max(axis=0)
        best_ends[improved] = row + 1 + scores[:, improved].argmax(axis=0)
    return best_scores.astype(np.int64), best_ends
