"""Unigram baseline for language model scores.

The full vocabulary grows with the corpus and is never broadcast. Only the most frequent words are,
so nearly all tokens, including all hot keys, are looked up map-side. Rare words use a join.
"""

from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    size,
    zeroifnull,
)

from tillflow.llm.arrays import Batches, blocks, numbers, segment_ids, pack_lists
from tillflow.llm.frames import most_frequent, spread, stored, select_texts
from tillflow.llm.words import split_words

SMOOTHING = 0.5

# Maximum word count and bytes per word for the lookup table sent to every task.
FREQUENT_WORDS, FREQUENT_WORD_BYTES = 1 << 18, 48


def _count_words(batches: Batches) -> Batches:
    for block in blocks(batches, "text"):
        words = split_words(block["text"])
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )


def _collect_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    short_words = counts.filter(octet_length("word") <= FREQUENT_WORD_BYTES)
    return most_frequent(short_words, col("count"), limit).toArrow().combine_chunks()


def _look_up_frequent(batches: Batches, frequent: pa.Table) -> Batches:
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + SMOOTHING), 0.0)
    for block in blocks(batches, "text"):
        words = split_words(block["text"])
        indices = numbers(
            pc.index_in(words.vocabulary, frequent["word"]).fill_null(-1)
        )[words.codes]
        rare_positions = np.flatnonzero(indices < 0)
        rare_words = words.vocabulary.take(words.codes[rare_positions])
        log_count_sums = np.bincount(
            segment_ids(words.lengths), log_counts[indices], len(block)
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.lengths,
                "frequent_sum": log_count_sums.astype(float),
                "rare": pack_lists(
                    rare_words, np.searchsorted(rare_positions, words.offsets)
                ),
            }
        )


def unigram_scores(
    docs: DataFrame, held_out: Column, max_frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Score all documents with a unigram model trained on those that are not ``held_out``.

    Tokens are the ASCII-lowercased words plus an end-of-sequence (EOS) token; null and empty texts
    contain only EOS. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (N) and ``base_score``, the sum of
    ``log10((count + 0.5) / (N + 0.5 * (distinct tokens + 1)))``.
    Duplicate rows are all counted but produce one output row; rows with a null id are dropped.
    ``max_frequent_words`` affects only the query plan, not the result.
    """
    texts = spread(select_texts(docs, coalesce(held_out, lit(False)).alias("held_out")))
    training = texts.filter("NOT held_out").select("text")
    partial_counts = training.mapInArrow(_count_words, "word string, count long")
    counts = stored(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    word_count, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    eos_count = training.count()
    total = word_count + eos_count + SMOOTHING * (vocab_size + bool(eos_count) + 1)

    lookup_fn = partial(
        _look_up_frequent, frequent=_collect_frequent_words(counts, max_frequent_words)
    )
    schema = "doc_id long, n_words long, frequent_sum double, rare array<string>"
    doc_stats = stored(
        texts.drop("held_out").mapInArrow(lookup_fn, schema).dropDuplicates(["doc_id"])
    )
    rare_words = doc_stats.select("doc_id", explode("rare").alias("word")).join(
        counts, "word"
    )
    rare_stats = rare_words.groupBy("doc_id").agg(
        count("*").alias("rare_known"),
        F.sum(F.log10(col("count") + SMOOTHING)).alias("rare_sum"),
    )
    n_unknown = size("rare") - zeroifnull("rare_known")
    n_tokens = col("n_words") + 1
    log_count_sum = (
        col("frequent_sum") + zeroifnull("rare_sum") + n_unknown * log10(SMOOTHING)
    )
    return doc_stats.join(rare_stats, "doc_id", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_words") - n_unknown + int(eos_count > 0)).alias("n_known"),
        lit(word_count + eos_count).cast("long").alias("train_tokens"),
        (log_count_sum + log10(eos_count + SMOOTHING) - n_tokens * log10(total)).alias(
            "base_score"
        ),
    )
