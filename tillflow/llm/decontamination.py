"""Detect benchmark items in training documents, including edited copies.

Items are split into overlapping passages. The first scan counts the benchmark's words across the
corpus, and each passage's rarer n-grams become its seeds. The second scan joins every position in
every document to the seeds and aligns the passage around each hit with Smith-Waterman, which
tolerates word substitutions, deletions and insertions. Rarity is ranked within each passage, so
every passage has seeds, even one that leaked a million times.

Seeds are joined map-side, without shuffling text. A benchmark that is too large to send to every
task is split into partitions, and both scans run once per partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tillflow.llm.alignment import MATCH, find_best_alignments
from tillflow.llm.arrays import (
    Batches,
    blocks,
    bounded_slices,
    is_run_start,
    lengths_to_offsets,
    segment_ids,
    find_sorted_indices,
    ragged_range,
)
from tillflow.llm.frames import (
    drop_null_ids,
    empty_dataframe,
    spread,
    stored,
    select_texts,
    text_or_empty,
    exclude_docs,
)
from tillflow.llm.sums import sum_over_tasks
from tillflow.llm.words import ngram_hashes, hash_strings, split_terms

# Bytes of benchmark text to index and send to the tasks at a time.
PARTITION_BYTES = 8 << 20

# Passages have at most this many words and overlap by half.
PASSAGE_WORDS = 64

# Insertions and deletions can shift an alignment from its seed; allow at least this many words.
MAX_ALIGNMENT_DRIFT = 16

_HITS_AT_ONCE = 1 << 19
_ALIGNMENTS_AT_ONCE = 1 << 12
_FOREIGN_WORD, _PADDING = -1, -2


@dataclass(frozen=True)
class LeakRule:
    """Thresholds and seed settings for leak detection.

    An alignment must score at least as high as an exact copy of ``min_share`` of the item, with
    that length clamped between ``min_words`` (or the item's length, if shorter) and
    ``enough_words``. Seeds are the rarest ``seed_share`` of a passage's ``seed_words``-grams.
    """

    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    seed_words: int = 3
    seed_share: float = 0.75


class _Passages(NamedTuple):
    """Passages, one per row of ``words``, as indices into ``vocabulary`` (sorted word hashes)."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    item_ids: np.ndarray
    needed: np.ndarray


class _Seeds(NamedTuple):
    """Inverted index of seed n-grams. ``grams[i]`` has the postings ``starts[i]:starts[i + 1]``."""

    grams: np.ndarray
    starts: np.ndarray
    passage: np.ndarray
    offset: np.ndarray


def _split_passages(items: pa.Table, rule: LeakRule) -> _Passages:
    terms = split_terms(items["text"].combine_chunks())
    vocabulary, codes = np.unique(terms.hashes(), return_inverse=True)
    stride = PASSAGE_WORDS // 2
    max_start = np.maximum(terms.lengths - PASSAGE_WORDS, 0)
    counts = np.where(terms.lengths >= rule.seed_words, -(-max_start // stride) + 1, 0)
    item_idx = segment_ids(counts)
    starts = terms.offsets[item_idx] + np.minimum(
        ragged_range(0 * counts, counts) * stride, max_start[item_idx]
    )
    lengths = np.minimum(terms.lengths, PASSAGE_WORDS)[item_idx]
    words = np.full((len(item_idx), PASSAGE_WORDS), _PADDING, np.int32)
    words[np.arange(PASSAGE_WORDS) < lengths[:, None]] = codes[
        ragged_range(starts, lengths)
    ]
    min_matches = np.clip(
        rule.min_share * terms.lengths[item_idx], rule.min_words, rule.enough_words
    )
    min_scores = MATCH * np.minimum(min_matches, lengths)
    return _Passages(
        vocabulary, words, lengths, items["item_id"].to_numpy()[item_idx], min_scores
    )


def _word_indices(
    block: pa.RecordBatch, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the benchmark vocabulary index of each word in a block, and the text offsets."""
    terms = split_terms(block["text"])
    indices = find_sorted_indices(vocabulary, hash_strings(terms.vocabulary)).astype(
        np.int32
    )
    return indices[terms.codes], terms.offsets


def _count_words(batches: Batches, vocabulary: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(vocabulary), np.int64)
    for block in blocks(batches, "text"):
        words, _ = _word_indices(block, vocabulary)
        counts += np.bincount(words[words != _FOREIGN_WORD], minlength=len(counts))
    return counts


def _choose_seeds(
    passages: _Passages, word_counts: np.ndarray, rule: LeakRule
) -> _Seeds:
    """Select each passage's rarest n-grams, by count across passages, then corpus word counts."""
    counts = passages.lengths - rule.seed_words + 1
    passage_idx = segment_ids(counts)
    offset = ragged_range(0 * counts, counts)
    positions = passage_idx * PASSAGE_WORDS + offset
    words = passages.words.ravel().clip(0)
    ngrams = ngram_hashes(passages.vocabulary[words], rule.seed_words)[positions]
    log_freq = sum(
        np.log1p(word_counts[words[positions + i]]) for i in range(rule.seed_words)
    )
    _, ngram_idx, ngram_counts = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )

    rarest_first = np.lexsort((log_freq, ngram_counts[ngram_idx], passage_idx))
    selected = rarest_first[offset < np.ceil(rule.seed_share * counts)[passage_idx]]
    selected = selected[np.argsort(ngrams[selected], kind="stable")]
    seed_ngrams, seed_counts = np.unique(ngrams[selected], return_counts=True)
    return _Seeds(
        seed_ngrams,
        lengths_to_offsets(seed_counts),
        passage_idx[selected],
        offset[selected],
    )


def _candidate_bands(
    words: np.ndarray,
    offsets: np.ndarray,
    vocabulary: np.ndarray,
    seeds: _Seeds,
    width: int,
) -> Iterator[np.ndarray]:
    """Yield size-limited batches of distinct (text, passage, band start) around the seed hits."""
    ngrams = ngram_hashes(vocabulary[words], width)
    is_known = words != _FOREIGN_WORD
    positions = np.flatnonzero(
        reduce(np.logical_and, (is_known[i:][: len(ngrams)] for i in range(width)))
    )
    seed_idx = find_sorted_indices(seeds.grams, ngrams[positions])
    positions = positions[seed_idx >= 0]
    seed_idx = seed_idx[seed_idx >= 0]
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    counts = np.diff(seeds.starts)[seed_idx]
    for chunk in bounded_slices(counts, _HITS_AT_ONCE):
        postings = ragged_range(seeds.starts[seed_idx[chunk]], counts[chunk])
        hits = segment_ids(counts[chunk])
        diagonal = (positions[chunk] - offsets[text_idx[chunk]])[hits] - seeds.offset[
            postings
        ]
        bands = np.stack(
            [
                text_idx[chunk][hits],
                seeds.passage[postings],
                (diagonal // MAX_ALIGNMENT_DRIFT - 1) * MAX_ALIGNMENT_DRIFT,
            ]
        )
        bands = bands[:, np.lexsort(bands)]
        bands = bands[:, is_run_start(*bands)]
        for start in range(0, bands.shape[1], _ALIGNMENTS_AT_ONCE):
            yield bands[:, start : start + _ALIGNMENTS_AT_ONCE]


def _align_candidates(
    batches: Batches, passages: _Passages, seeds: _Seeds, width: int
) -> Batches:
    for block in blocks(batches, "text"):
        words, offsets = _word_indices(block, passages.vocabulary)
        bands = _candidate_bands(words, offsets, passages.vocabulary, seeds, width)
        for text_idx, passage_idx, band_start in bands:
            positions = (offsets[text_idx] + band_start)[:, None] + np.arange(
                PASSAGE_WORDS + 3 * MAX_ALIGNMENT_DRIFT - 1
            )
            in_bounds = (positions >= offsets[text_idx, None]) & (
                positions < offsets[text_idx + 1, None]
            )
            windows = np.where(
                in_bounds, words.take(positions, mode="clip"), _FOREIGN_WORD
            )
            score, end = find_best_alignments(passages.words[passage_idx], windows)
            alignments = {
                "doc_id": block["doc_id"].take(text_idx),
                "item_id": passages.item_ids[passage_idx],
                "score": score,
                "similarity": score / (MATCH * passages.lengths[passage_idx]),
                "end_word": band_start + end,
            }
            yield pa.record_batch(alignments).filter(
                score >= passages.needed[passage_idx]
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    part_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Outputs ``doc_id``, ``item_id`` and the best alignment's ``score``, ``similarity`` (1 for an
    exact copy of a passage) and ``end_word``; ties go to the last alignment. Matching ignores case
    and punctuation. Null or empty texts and items shorter than a seed never match. Results are
    deduplicated, and documents or items with a null id are dropped.
    """
    texts = spread(select_texts(docs).withColumn("text", make_valid_utf8("text")))
    items = benchmark.filter("item_id IS NOT NULL").select(
        col("item_id").cast("long").alias("item_id"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    num_partitions = (
        items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    ) // part_bytes + 1
    schema = "doc_id long, item_id long, score long, similarity double, end_word long"
    matches = empty_dataframe(docs.sparkSession, schema)
    for partition in range(num_partitions):
        partition_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition
        )
        passages = _split_passages(partition_items.distinct().toArrow(), rule)
        if len(passages.words):
            count_fn = partial(_count_words, vocabulary=passages.vocabulary)
            word_counts = sum_over_tasks(
                texts.select("text"), count_fn, len(passages.vocabulary)
            )
            seeds = _choose_seeds(passages, word_counts, rule)
            align_fn = partial(
                _align_candidates, passages=passages, seeds=seeds, width=rule.seed_words
            )
            matches = matches.union(stored(texts.mapInArrow(align_fn, schema)))
    best = F.max(struct("score", "similarity", "end_word")).alias("best")
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each document's ``contaminated`` flag and matched benchmark item count, ``n_items``.

    ``item_id`` is the most similar item (smallest id on a tie; null if none match), with its
    ``similarity`` (0 if none match). Edge cases are handled as in ``find_leaks``.
    """
    leaks_by_doc = find_leaks(docs, benchmark, rule).groupBy("doc_id")
    summary = leaks_by_doc.agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    joined = drop_null_ids(docs).select("doc_id").join(summary, "doc_id", "left")
    flagged = joined.select(
        "doc_id", isnotnull("n_items").alias("contaminated"), *summary.columns[1:]
    )
    return flagged.fillna({"n_items": 0, "similarity": 0.0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving the input columns."""
    return exclude_docs(docs, find_leaks(docs, benchmark, rule))
