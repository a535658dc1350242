"""A convolutional text classifier over hashed word embeddings.

See Kim, "Convolutional neural networks for sentence classification" (2014). A word's vector is the
sum of two embeddings: one for the word's hash and one for the hash of its prefix, which inflected
forms share. The embedding table is sparse over 64-bit hashes, so unrelated words do not collide,
and hashes not seen in training map to the zero vector. One channel per hash is frozen and holds
the strength of its association with the positive class. This lets max pooling find the few
discriminative words in a long text from the first training step.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import distinct, segment_ids, find_sorted_indices
from tillflow.llm.optimizer import Adam, weight_views, allocate_weights
from tillflow.llm.weak_supervision import sigmoid
from tillflow.llm.words import TokenizedTexts, hash_strings, split_terms

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
CHANNELS = 8
STEM_LETTERS = 5

EPOCHS, MIN_STEPS, BATCH_TEXTS = 2, 300, 32
FILTER_RATE, EMBEDDING_RATE = 0.01, 0.02

# Training scales each text's vectors by a random factor between this and 1 to mimic rarer words, so
# the filters also learn weaker signals. Word dropout would remove the only signal in some texts.
MIN_EVIDENCE = 0.6

# Smoothing prior: each hash starts with this many pseudo-texts, split by the overall class ratio.
_PRIOR_TEXTS = 8

_HASHES_PER_WORD, _SPAN = 2, max(FILTER_WIDTHS)
_WORDS_PER_BATCH = 1 << 15
_FILTER_MASK = np.arange(_SPAN) < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
_SHAPES = {
    "filters": (len(_FILTER_MASK), _SPAN, CHANNELS),
    "head": (len(_FILTER_MASK),),
    "bias": (1,),
}


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    stems = pc.dictionary_encode(
        pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LETTERS)
    )
    stem_hashes = hash_strings(stems.dictionary, seed=1)[stems.indices.to_numpy()]
    return np.stack([hash_strings(words.vocabulary), stem_hashes]).view(np.int64)


def _rows(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Return the word and stem embedding indices per vocabulary entry, then -1 for padding."""
    return np.stack(
        [np.append(find_sorted_indices(hashes, h), -1) for h in _hash_words(words)]
    )


def _padded_texts(words: TokenizedTexts, pad_code: int) -> Iterator[np.ndarray]:
    """Yield each text's word codes, right-padded so that every filter fits at least once."""
    padding = np.full(_SPAN, pad_code, words.codes.dtype)
    return (
        np.concatenate([words.codes[start:stop], padding])
        for start, stop in pairwise(words.offsets)
    )


def _convolve(vectors: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Compute each filter's response at each position in a sequence of word vectors."""
    num_positions = len(vectors) - _SPAN + 1
    responses = filters[:, 0] @ vectors[:num_positions].T
    for shift in range(1, _SPAN):
        responses += filters[:, shift] @ vectors[shift : shift + num_positions].T
    return responses


@dataclass(frozen=True)
class ConvNet:
    """A classifier with sorted ``hashes``, an embedding ``table`` (last row zero) and weights."""

    hashes: np.ndarray
    table: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text, without truncation."""
        words = split_terms(texts)
        weights = weight_views(self.weights, _SHAPES)
        vectors = self.table.take(_rows(words, self.hashes), axis=0).sum(axis=0)
        pooled = np.zeros((len(texts), len(_FILTER_MASK)), np.float32)
        for maxima, codes in zip(pooled, _padded_texts(words, len(words.vocabulary))):
            for start in range(0, len(codes) - _SPAN + 1, _WORDS_PER_BATCH):
                chunk = vectors.take(
                    codes[start : start + _WORDS_PER_BATCH + _SPAN - 1], axis=0
                )
                np.maximum(
                    maxima, _convolve(chunk, weights["filters"]).max(axis=1), out=maxima
                )
        return sigmoid(
            (pooled * weights["head"]).sum(axis=1, dtype=float) + weights["bias"]
        )


def count_hashes(texts: pa.Array, labels: np.ndarray) -> pa.RecordBatch:
    """Return each ``hash`` in the texts with its ``channel`` and document frequency per class."""
    words, batches = split_terms(texts), []
    text_idx = segment_ids(words.lengths)
    for channel, word_hashes in enumerate(_hash_words(words)):
        hashes, inverse = np.unique(word_hashes, return_inverse=True)
        hash_idx, doc_idx = np.divmod(
            distinct(inverse[words.codes] * len(texts) + text_idx), len(texts)
        )
        negative, positive = (
            np.bincount(hash_idx[labels[doc_idx] == label], minlength=len(hashes))
            for label in (0, 1)
        )
        columns = [hashes, np.full(len(hashes), channel), negative, positive]
        batches.append(
            pa.record_batch(columns, ["hash", "channel", "negative", "positive"])
        )
    return pa.concat_batches(batches)


def encode(texts: pa.Array, hashes: np.ndarray) -> pa.Array:
    """Encode each text's words as indices into the sorted ``hashes``, using -1 for unknown ones."""
    words = split_terms(texts)
    rows = _rows(words, hashes).astype(np.int32)
    padded = _padded_texts(words, len(words.vocabulary))
    return pa.array([rows[:, codes].tobytes() for codes in padded], pa.binary())


def _positive_log_odds_ratio(counts: np.ndarray, positive_rate: float) -> np.ndarray:
    """Return each hash's smoothed log-odds ratio, with negative values clipped to 0."""
    negative, positive = np.maximum(counts, 0)
    odds = (positive / positive_rate + _PRIOR_TEXTS) / (
        negative / (1 - positive_rate) + _PRIOR_TEXTS
    )
    return np.append(np.log(odds).clip(0), 0).astype(np.float32)


def _init_weights(rng: np.random.Generator) -> np.ndarray:
    weights = allocate_weights(_SHAPES)
    params = weight_views(weights, _SHAPES)
    params["filters"][:] = rng.normal(0, 0.1, _SHAPES["filters"])
    params["filters"][:, :, :_HASHES_PER_WORD] += (
        0.5 / _FILTER_MASK.sum(axis=1)[:, None, None]
    )
    params["filters"] *= _FILTER_MASK[:, :, None]
    params["head"][:] = 0.1
    params["bias"][:] = -4
    return weights


def train(
    vocabulary: pa.Table,
    texts: Sequence[pa.Buffer],
    labels: np.ndarray,
    class_weights: np.ndarray,
    seed: int,
) -> ConvNet:
    """Fit the classifier to encoded texts and binary labels, using per-class weights.

    ``vocabulary`` holds the counts of the hashes used to encode the texts, sorted by hash.
    """
    hashes, channel, *counts = (column.to_numpy() for column in vocabulary.columns)
    counts, positive_rate = np.stack(counts), (labels.sum() + 1) / (len(labels) + 2)
    # Use leave-one-out counts to avoid target leakage and match what a new text sees at inference.
    log_odds = np.stack(
        [
            _positive_log_odds_ratio(counts - one_hot[:, None], positive_rate)
            for one_hot in np.eye(2, dtype=int)
        ]
    )

    rng = np.random.default_rng(seed)
    table = np.zeros((len(hashes) + 1, CHANNELS), np.float32)
    weights = _init_weights(rng)
    gradient = np.zeros_like(weights)
    adam = Adam(len(weights))
    params = weight_views(weights, _SHAPES)
    grads = weight_views(gradient, _SHAPES)

    def find_max_response_spans(text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        text = np.frombuffer(texts[text_idx], np.int32).reshape(_HASHES_PER_WORD, -1)
        vectors = table.take(text[0], axis=0) + table.take(text[1], axis=0)
        vectors[:, :_HASHES_PER_WORD] = log_odds[labels[text_idx]].take(text).T
        vectors *= rng.uniform(MIN_EVIDENCE, 1)
        spans = _convolve(vectors, params["filters"]).argmax(axis=1)[
            :, None
        ] + np.arange(_SPAN)
        return vectors[spans], text[:, spans]

    steps = max(EPOCHS * len(texts) // BATCH_TEXTS, MIN_STEPS) if texts else 0
    order = np.resize(rng.permutation(len(texts)), (steps, BATCH_TEXTS))
    for step, batch in enumerate(order):
        spans, rows = map(np.stack, zip(*map(find_max_response_spans, batch)))
        pooled = np.einsum("bfsc,fsc->bf", spans, params["filters"])
        error = sigmoid(pooled @ params["head"] + params["bias"]) - labels[batch]
        error *= class_weights[labels[batch]]
        d_pooled = error[:, None] * params["head"]
        grads["head"][:], grads["bias"][:] = error @ pooled, error.sum()
        grads["filters"][:] = (
            np.einsum("bf,bfsc->fsc", d_pooled, spans) * _FILTER_MASK[:, :, None]
        )
        d_spans = (
            d_pooled[:, None, :, None, None] * params["filters"][..., _HASHES_PER_WORD:]
        )
        np.subtract.at(
            table[:, _HASHES_PER_WORD:],
            rows,
            (EMBEDDING_RATE * d_spans).astype(np.float32),
        )
        table[-1] = 0
        adam.step(weights, gradient / BATCH_TEXTS, FILTER_RATE * (1 - step / steps))

    table[np.arange(len(hashes)), channel] = _positive_log_odds_ratio(
        counts, positive_rate
    )[:-1]
    return ConvNet(hashes, table, weights)
