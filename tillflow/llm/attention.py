"""A small causal self-attention model over subword ids, with forward and backward passes.

Each position attends to itself and earlier positions, using a learned relative position bias. Its
embedding and attention output feed one hidden layer. A two-level softmax then predicts the next
symbol's frequency class and its index within that class, at about the square root of the cost of
a full softmax (Goodman, "Classes for fast maximum entropy training", 2001).
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

from tillflow.llm.arrays import distinct, lengths_to_offsets, segment_ids, ragged_range
from tillflow.llm.optimizer import Shapes, weight_views, allocate_weights

# Lower bound on logits relative to their maximum. Clipping avoids very slow subnormal arithmetic.
_MIN_BITS = -60.0

# Logits are converted to base 2 because exp2 is twice as fast as exp.
_BITS_PER_NAT = 1 / math.log(2)


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. The last ``stride`` of ``context`` tokens each predict the next token."""

    context: int = 20
    stride: int = 16
    width: int = 12
    hidden: int = 24
    classes: int = 20

    def __post_init__(self):
        if not 0 < self.stride <= self.context:
            raise ValueError("stride must be between 1 and context")


def _attention_scores(
    keys: np.ndarray, queries: np.ndarray, scale: float
) -> np.ndarray:
    """Compute scaled dot products per window, one row per key position for a softmax on axis 0."""
    num_windows, context, _ = keys.shape
    scores = np.empty((context, num_windows, queries.shape[1]), keys.dtype)
    queries_t = queries.transpose(0, 2, 1).copy()
    queries_t *= scale
    np.matmul(keys, queries_t, out=scores.transpose(1, 0, 2))
    return scores.reshape(context, -1)


def _exp2_in_place(logits: np.ndarray) -> np.ndarray:
    """Convert base-2 logits to unnormalized probabilities in place and return the column sums."""
    logits -= logits.max(axis=0)
    return np.exp2(logits.clip(_MIN_BITS, 0, out=logits), out=logits).sum(axis=0)


def _softmax_log_probs(
    weights: np.ndarray,
    hidden: np.ndarray,
    wanted: np.ndarray,
    gradient: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return target log-probs. If ``gradient`` is given, fill it and also return ``hidden``'s."""
    # Logits relative to the first symbol's rarely leave the numerically safe range. If a column sum
    # shows that one did, subtract the maximum instead, which takes two more passes.
    relative_weights = _BITS_PER_NAT * (weights - weights[0])
    scores = relative_weights @ hidden.T
    normalizer = np.exp2(
        scores.clip(_MIN_BITS, -_MIN_BITS, out=scores), out=scores
    ).sum(axis=0)
    if normalizer.max() >= 2**-_MIN_BITS:
        scores = relative_weights @ hidden.T
        normalizer = _exp2_in_place(scores)
    target_idx = wanted * len(wanted) + np.arange(len(wanted))
    probability = scores.take(target_idx) / normalizer
    if gradient is None:
        return np.log(probability), None
    scores *= 1 / normalizer
    scores.ravel()[target_idx] = probability - 1
    np.matmul(scores, hidden, out=gradient)
    return np.log(probability), scores.T @ weights


@dataclass(frozen=True)
class AttentionModel:
    """Model weights and the mapping from subword ids to symbols.

    Symbols are the subword ids seen in training, most frequent first. Out-of-vocabulary ids share
    the last symbol and split its probability equally. The largest id marks a text's start and end.
    """

    architecture: Architecture
    symbol_of: np.ndarray
    class_starts: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, architecture: Architecture, seed: int):
        """Create an untrained model that predicts each id in proportion to its count."""
        counts = np.append(counts[:-1], max(counts[-1], 1))
        seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        symbol_of = np.full(len(counts), len(seen_ids), np.int32)
        symbol_of[seen_ids] = np.arange(len(seen_ids))
        frequency = np.append(counts[seen_ids], 0.5)

        mass = np.cumsum(np.sqrt(frequency))
        boundaries = np.searchsorted(
            mass, np.linspace(0, mass[-1], architecture.classes, False)
        )
        starts = distinct(np.append(boundaries, len(frequency)))
        model = cls(architecture, symbol_of, starts, np.empty(0))
        model = replace(model, weights=allocate_weights(model.shapes))

        params = weight_views(model.weights, model.shapes)
        rng = np.random.default_rng(seed)
        for name, scale in {"embedding": 0.5, "query": 0.05, "hidden": 0.3}.items():
            params[name][:] = rng.normal(0, scale, params[name].shape)
        class_frequency = np.add.reduceat(frequency, starts[:-1])
        params["class"][:, 0] = np.log(class_frequency / class_frequency.sum())
        params["symbol"][:, 0] = np.log(
            frequency / np.repeat(class_frequency, np.diff(starts))
        )
        return model

    @property
    def symbols(self) -> int:
        """The number of symbols. Also used as the padding symbol, which is never predicted."""
        return int(self.class_starts[-1])

    @property
    def shapes(self) -> Shapes:
        """The layout of ``weights``. Hidden unit 0 is constant and provides the output biases."""
        width = self.architecture.width
        hidden = self.architecture.hidden
        return {
            "embedding": (self.symbols + 1, width),
            "distance": (self.architecture.context,),
            "query": (width, width),
            "hidden": (2 * width, hidden),
            "class": (len(self.class_starts) - 1, hidden),
            "symbol": (self.symbols, hidden),
        }

    @cached_property
    def _named_weights(self) -> dict[str, np.ndarray]:
        return weight_views(self.weights, self.shapes)

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows and text indices. Each token and end marker is predicted once."""
        context = self.architecture.context
        stride = self.architecture.stride
        prefix_len = context - stride + 1
        lengths = np.diff(offsets)
        window_counts = lengths // stride + 1
        starts = lengths_to_offsets(prefix_len + window_counts * stride)
        stream = np.full(starts[-1] + context, self.symbols, np.int32)
        stream[starts[:-1, None] + np.arange(prefix_len)] = self.symbol_of[-1]
        stream[ragged_range(starts[:-1] + prefix_len, lengths)] = self.symbol_of[ids]
        stream[starts[:-1] + prefix_len + lengths] = self.symbol_of[-1]
        text_idx = segment_ids(window_counts)
        window_starts = np.arange(len(text_idx)) * stride + text_idx * prefix_len
        return (
            np.lib.stride_tricks.sliding_window_view(stream, context + 1)[
                window_starts
            ],
            text_idx,
        )

    def log_probabilities(
        self, windows: np.ndarray, gradient: np.ndarray | None = None
    ) -> np.ndarray:
        """Return natural log-probabilities of each window's last ``stride`` symbols; 0 for padding.

        If ``gradient`` is given, fill it with the gradient of the total negative log-likelihood.
        """
        context = self.architecture.context
        stride = self.architecture.stride
        weights = self._named_weights
        width = self.architecture.width

        inputs = weights["embedding"].take(windows[:, :-1], axis=0)
        query_inputs = inputs[:, -stride:]
        query_proj = weights["query"] / width
        queries = query_inputs @ query_proj
        distance = np.arange(context - stride, context) - np.arange(context)[:, None]
        causal_mask = distance >= 0
        position_bias = np.where(
            causal_mask, _BITS_PER_NAT * weights["distance"][distance], -np.inf
        )
        attention = _attention_scores(inputs, queries, _BITS_PER_NAT)
        attention += np.tile(position_bias, len(windows))
        attention *= 1 / _exp2_in_place(attention)
        attention = attention.reshape(context, -1, stride)
        attn_output = attention.transpose(1, 2, 0) @ inputs
        features = np.concatenate([query_inputs, attn_output], axis=2).reshape(
            -1, 2 * width
        )
        hidden = features @ weights["hidden"]
        hidden.clip(0, np.inf, out=hidden)[:, 0] = 1

        grads = None if gradient is None else weight_views(gradient, self.shapes)
        log_probs, d_hidden = self._output(
            weights, hidden, windows[:, -stride:].ravel(), grads
        )
        if grads is None:
            return log_probs.reshape(-1, stride)

        d_hidden *= hidden > 0
        d_hidden[:, 0] = 0
        grads["hidden"][:] = features.T @ d_hidden
        d_hidden = d_hidden.reshape(len(windows), stride, -1)
        d_query_inputs, d_attn_output = (
            d_hidden @ w.T.copy() for w in np.split(weights["hidden"], 2)
        )
        d_scores = _attention_scores(inputs, d_attn_output, 1).reshape(attention.shape)
        d_scores -= np.einsum("kwq,kwq->wq", d_scores, attention)
        d_scores *= attention
        d_queries = d_scores.transpose(1, 2, 0) @ inputs
        d_query_inputs += d_queries @ query_proj.T.copy()
        d_inputs = attention.transpose(1, 0, 2) @ d_attn_output
        d_inputs += d_scores.transpose(1, 0, 2) @ queries
        d_inputs[:, -stride:] += d_query_inputs

        grads["query"][:] = features[:, :width].T @ d_queries.reshape(-1, width) / width
        ones = np.ones(len(windows), d_scores.dtype)
        grads["distance"][:] = np.bincount(
            distance[causal_mask], (ones @ d_scores)[causal_mask]
        )
        input_symbols = windows[:, :-1].astype(np.intp).ravel()
        grads["embedding"][:] = 0
        for embedding_grad, input_grad in zip(
            grads["embedding"].T, d_inputs.reshape(-1, width).T
        ):
            np.add.at(embedding_grad, input_symbols, input_grad)
        return log_probs.reshape(-1, stride)

    def _output(
        self, weights: dict, hidden: np.ndarray, targets: np.ndarray, grads: dict | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Predict each target's class, then the target among the symbols of that class."""
        class_of = segment_ids(
            np.diff(self.class_starts, append=self.symbols + 1)
        ).astype(np.uint16)
        classes = class_of[targets]
        bounds = lengths_to_offsets(
            np.bincount(classes, minlength=len(self.class_starts))[:-1]
        )
        order = np.argsort(classes, kind="stable")
        states = hidden.take(order, axis=0)
        sorted_targets = targets[order].astype(np.intp)

        # Padding sorts last. Zero its states so it does not contribute to the weight gradients.
        states[bounds[-1] :] = 0
        class_ids = np.minimum(classes[order], len(bounds) - 2).astype(np.intp)
        log_probs, d_states = _softmax_log_probs(
            weights["class"], states, class_ids, grads and grads["class"]
        )
        for (low, high), (start, stop) in zip(
            pairwise(bounds), pairwise(self.class_starts)
        ):
            if grads:
                grads["symbol"][start:stop] = 0
            if stop - start > 1 and high > low:
                layer = weights["symbol"][start:stop]
                local_ids = sorted_targets[low:high] - start
                grad = grads and grads["symbol"][start:stop]
                local_log_probs, d_local = _softmax_log_probs(
                    layer, states[low:high], local_ids, grad
                )
                log_probs[low:high] += local_log_probs
                if grads:
                    d_states[low:high] += d_local

        if (is_unseen := sorted_targets == self.symbols - 1).any():
            log_probs[is_unseen] -= np.log(len(self.symbol_of) - self.symbols + 1)
        log_probs[bounds[-1] :] = 0
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if grads is None:
            return log_probs[inverse_order], None
        d_states[bounds[-1] :] = 0
        return log_probs[inverse_order], d_states.take(inverse_order, axis=0)
