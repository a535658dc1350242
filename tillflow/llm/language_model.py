"""Text scoring with a causal self-attention model trained on the corpus itself.

Training runs for exactly one epoch, split into a few stages of increasing size. In each stage,
every task trains a model replica on its own partition, and Spark averages the replicas, weighted by
token count (McMahan et al., "Communication-efficient learning of deep networks from decentralized
data", 2017). Only model-sized aggregates are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, make_valid_utf8, when

from tillflow.llm.arrays import Batches, blocks, pack_bytes, unpack_bytes
from tillflow.llm.attention import Architecture, AttentionModel
from tillflow.llm.frames import spread, stored, select_texts, uniform
from tillflow.llm.optimizer import Adam
from tillflow.llm.subwords import SubwordTokenizer
from tillflow.llm.sums import sum_over_tasks

# Replicas can be averaged only if their hidden units are aligned, so a single replica is warmed up
# first, on about this many tokens and at most half of the training data.
WARM_UP_TOKENS = 2_000_000

# Cumulative fractions of the post-warm-up texts at which the replicas are averaged.
STAGES = (0.1, 0.4, 1.0)

# The learning rate decays to half its base value after _HALVING_STEPS steps.
LEARNING_RATE, _HALVING_STEPS = 0.02, 400

# Initial and maximum batch size, in windows. The batch size ramps up during training.
BATCH_WINDOWS = (32, 768)

# Average replicas in fixed point with this many fractional bits so the sum is order-independent.
_FIXED_POINT_BITS = 36

_ID_BLOCK_BYTES, _SCORED_AT_ONCE = 1 << 20, 1536


def _tokenize(batches: Batches, subwords: SubwordTokenizer) -> Batches:
    for block in blocks(batches, "text"):
        ids = pack_bytes(*subwords.encode(block["text"]))
        yield block.drop_columns("text").append_column("ids", ids)


def _id_blocks(batches: Batches, id_type: np.dtype) -> Iterator[tuple]:
    for block in blocks(batches, "ids", _ID_BLOCK_BYTES):
        data, offsets = unpack_bytes(block["ids"])
        yield block, data.view(id_type), offsets // id_type.itemsize


def _count_ids(batches: Batches, id_type: np.dtype, size: int) -> np.ndarray:
    """Count occurrences of each token id. The last element is the number of texts."""
    counts = np.zeros(size + 1, np.int64)
    for block, ids, _ in _id_blocks(batches, id_type):
        counts += np.append(np.bincount(ids, minlength=size), len(block))
    return counts


def _train_replica(
    model: AttentionModel,
    id_type: np.dtype,
    start_step: int,
    tokens: int,
    seed: int,
    batches: Batches,
) -> np.ndarray:
    """Train a replica and return its token-weighted weight and step count deltas in fixed point."""
    replica = replace(model, weights=model.weights.copy())
    optimizer = Adam(len(replica.weights))
    gradient = np.zeros_like(replica.weights)
    rng = np.random.default_rng(seed)
    step = start_step
    tokens_seen = 0
    for block, ids, offsets in _id_blocks(batches, id_type):
        windows, _ = replica.windows(ids, offsets)
        pending_indices = rng.permutation(len(windows))
        tokens_seen += len(ids) + len(block)
        while len(pending_indices):
            batch_size = min(BATCH_WINDOWS[0] + step // 2, BATCH_WINDOWS[1])
            replica.log_probabilities(windows[pending_indices[:batch_size]], gradient)
            warm_up_factor = min((step - start_step + 1) / 10, 1.0)
            learning_rate = LEARNING_RATE * warm_up_factor / (1 + step / _HALVING_STEPS)
            optimizer.step(replica.weights, gradient / batch_size, learning_rate)
            pending_indices = pending_indices[batch_size:]
            step = step + 1
    delta = np.append(replica.weights - model.weights, step - start_step)
    return np.rint(np.ldexp(delta * (tokens_seen / tokens), _FIXED_POINT_BITS)).astype(
        np.int64
    )


def train_model(
    tokenized: DataFrame,
    subwords: SubwordTokenizer,
    architecture: Architecture,
    seed: int,
) -> AttentionModel:
    """Train a model on all rows (``doc_id``, ``ids``). The input should be materialized."""
    count_fn = partial(_count_ids, id_type=subwords.id_type, size=subwords.size)
    counts = sum_over_tasks(tokenized.select("ids"), count_fn, subwords.size + 1)
    model = AttentionModel.from_counts(counts, architecture, seed)
    global_step = 0

    random_key = uniform(seed, "doc_id")
    warm_up_frac = WARM_UP_TOKENS / max(int(counts.sum()), 2 * WARM_UP_TOKENS)
    bounds = [
        0.0,
        warm_up_frac,
        *(1 - (1 - warm_up_frac) * (1 - frac) for frac in STAGES),
    ]
    stages = [
        (random_key > low) & (random_key <= high) for low, high in pairwise(bounds)
    ]
    doc_tokens = length("ids") / subwords.id_type.itemsize + 1
    stage_tokens = tokenized.agg(
        *(F.sum(when(stage, doc_tokens)) for stage in stages)
    ).first()
    for stage, tokens in zip(stages, stage_tokens):
        if not tokens:
            continue
        stage_df = tokenized.filter(stage)
        if stage is stages[0]:
            stage_df = stage_df.repartition(1).sortWithinPartitions(random_key)
        train_fn = partial(
            _train_replica, model, subwords.id_type, global_step, tokens, seed
        )
        fixed_point_sum = sum_over_tasks(
            stage_df.select("ids"), train_fn, len(model.weights) + 1
        )
        delta = np.ldexp(fixed_point_sum, -_FIXED_POINT_BITS)
        model = replace(model, weights=(model.weights + delta[:-1]).astype(np.float32))
        global_step += round(delta[-1])
    return model


def _score(batches: Batches, model: AttentionModel, id_type: np.dtype) -> Batches:
    for block, ids, offsets in _id_blocks(batches, id_type):
        windows, text_indices = model.windows(ids, offsets)
        chunks = np.array_split(windows, -(-len(windows) // _SCORED_AT_ONCE))
        log_probs = [
            model.log_probabilities(chunk).sum(axis=1, dtype=float) for chunk in chunks
        ]
        scores = np.bincount(text_indices, np.concatenate(log_probs)) / np.log(10)
        with_counts = block.drop_columns("ids").append_column(
            "n_subwords", pa.array(np.diff(offsets) + 1)
        )
        yield with_counts.append_column("score", pa.array(scores))


def attention_scores(
    docs: DataFrame,
    held_out: Column,
    vocabulary_path: str | None = None,
    architecture: Architecture = Architecture(),
    seed: int = 0,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Returns ``doc_id``, ``held_out``, ``n_subwords`` (including the end-of-text token) and
    ``score``, the log10 probability of the whole text. ``vocabulary_path`` points to a tiktoken
    rank file and defaults to a multilingual one in ``TOKENIZER_DIR``.

    A null or empty text is scored as just the end-of-text token. Subwords unseen in training get a
    small probability, even if the training set is empty. Duplicate rows are each trained on and
    scored, a null ``held_out`` is treated as false, and rows with a null id are dropped.
    """
    subwords = SubwordTokenizer(vocabulary_path)
    texts = select_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    texts = spread(texts.withColumn("text", make_valid_utf8("text")))
    base_schema = "doc_id long, held_out boolean"
    tokenized = stored(
        texts.mapInArrow(
            partial(_tokenize, subwords=subwords), f"{base_schema}, ids binary"
        )
    )
    model = train_model(tokenized.filter("NOT held_out"), subwords, architecture, seed)
    score_fn = partial(_score, model=model, id_type=subwords.id_type)
    return tokenized.mapInArrow(
        score_fn, f"{base_schema}, n_subwords long, score double"
    )
