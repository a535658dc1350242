"""Tests for the attention model's numerics, its held-out scores, and the unigram baseline."""

import random
import zlib
from collections import Counter
from dataclasses import replace
from math import isfinite, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    add_edge_cases,
    collect_by_id,
    documents,
    generate_text,
    records,
    read_sample_texts,
    tokenize,
)
from tillflow.llm import jobs
from tillflow.llm.attention import Architecture, AttentionModel
from tillflow.llm.language_model import attention_scores
from tillflow.llm.optimizer import weight_views
from tillflow.llm.subwords import SubwordTokenizer
from tillflow.llm.unigrams import unigram_scores


@pytest.fixture
def model():
    counts = np.array([9, 0, 5, 1, 0, 3, 2, 2, 4])
    initial_model = AttentionModel.from_counts(
        counts, Architecture(6, 4, 4, 5, 3), seed=0
    )
    noise = np.random.default_rng(0).normal(0, 0.3, len(initial_model.weights))
    return replace(initial_model, weights=initial_model.weights + noise)


def token_log_probabilities(model, token_ids):
    windows, _ = model.windows(np.array(token_ids, int), np.array([0, len(token_ids)]))
    return model.log_probabilities(windows).ravel()


def test_gradient_matches_finite_differences(model):
    windows, _ = model.windows(
        np.array([0, 2, 3, 1, 5, 6, 7, 0, 0, 2]), np.array([0, 7, 7, 10])
    )
    gradient = np.full_like(model.weights, np.nan)
    model.log_probabilities(windows, gradient)

    def loss(delta):
        return (
            -replace(model, weights=model.weights + delta)
            .log_probabilities(windows)
            .sum()
        )

    expected = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("length", [0, 1, 3, 4, 5, 12])
def test_each_token_is_predicted_once_from_preceding_tokens_only(model, length):
    prefix = [0, 2, 3, 5, 6, 7, 1, 0, 2, 2, 4, 3][:length]
    assert np.count_nonzero(token_log_probabilities(model, prefix)) == length + 1
    continuations = [
        token_log_probabilities(model, [*prefix, next_id]) for next_id in range(9)
    ]
    assert sum(
        np.exp(log_probs[length]) for log_probs in continuations
    ) == pytest.approx(1)
    assert all(
        log_probs[:length] == pytest.approx(continuations[0][:length])
        for log_probs in continuations
    )


@pytest.mark.parametrize("shift", [-20, 500])
def test_log_odds_are_invariant_to_logit_shift(model, shift):
    def compute_log_odds():
        return (
            token_log_probabilities(model, [3])[0]
            - token_log_probabilities(model, [2])[0]
        )

    before = compute_log_odds()
    weight_views(model.weights, model.shapes)["class"][1:, 0] += shift
    assert compute_log_odds() == pytest.approx(before)


def test_windows_overlap(model):
    assert (
        token_log_probabilities(model, [0, 0, 2, 0, 5])[4]
        != token_log_probabilities(model, [0, 0, 3, 0, 5])[4]
    )


def test_subwords_decode_to_normalised_text():
    texts = ["Hello  WORLD\n", "", "É😀 \u00a0x <|endoftext|>", "q" * 500, "hello"]
    tokenizer = SubwordTokenizer()
    token_ids, offsets = tokenizer.encode(pa.array(texts))
    decoded = [
        tokenizer._encoding.decode(ids.tolist())
        for ids in np.split(token_ids, offsets[1:-1])
    ]
    assert decoded == ["".join(f" {word}" for word in tokenize(text)) for text in texts]


def assert_baseline(actual, texts, is_held_out):
    tokens_by_id = {doc_id: [*tokenize(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert actual.keys() == texts.keys()
    for doc_id, tokens in tokens_by_id.items():
        row = actual[doc_id]
        num_known = sum(token in counts for token in tokens)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(tokens),
            num_known,
            counts.total(),
        )
        assert row["base_score"] == pytest.approx(
            sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )


@pytest.mark.parametrize("frequent_words", [0, 20, 10_000])
def test_baseline_matches_brute_force_for_any_broadcast_size(spark, frequent_words):
    texts = [
        None,
        "",
        " \t",
        "É é A a\x0bb\x1cc\u00a0d",
        "w" * 99,
        *(generate_text(i, 90, 200) for i in range(9)),
    ]
    scored_df = unigram_scores(
        documents(spark, texts), col("doc_id") % 3 == 2, frequent_words
    )
    assert_baseline(
        collect_by_id(scored_df), dict(enumerate(texts)), lambda doc_id: doc_id % 3 == 2
    )


def test_job_scores_sample_documents(spark, small_dir):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 1

    actual = collect_by_id(jobs.language_model_scores(spark, small_dir))
    assert_baseline(actual, read_sample_texts(small_dir), is_held_out)
    assert all(
        row["held_out"] == is_held_out(doc_id) and row["score"] < 0
        for doc_id, row in actual.items()
    )


def test_attention_learns_dependencies_beyond_previous_word(spark):
    rng = random.Random(0)
    colours = "red blue green black".split()

    def make_text(matching_pairs):
        pairs = (
            (colour, colour if matching_pairs else rng.choice(colours))
            for colour in rng.choices(colours, k=60)
        )
        return " ".join(f"if {first} then {second}" for first, second in pairs)

    docs = documents(
        spark,
        [make_text(True), make_text(False), *(make_text(True) for _ in range(1500))],
    )
    scored = collect_by_id(attention_scores(docs, col("doc_id") < 2).filter("held_out"))
    assert scored[0]["score"] > -60 * 1.5 * log10(4)
    assert scored[1]["score"] < -60 * 2 * log10(4)


def test_edge_cases(spark):
    docs = documents(spark, [None, "", "😀 unseen", generate_text(1, 100_000)])
    edge_case_df = add_edge_cases(docs.union(docs))
    for held_out in (lit(True), lit(None)):
        scored = records(attention_scores(edge_case_df, held_out))
        assert sorted(row["doc_id"] for row in scored) == [0, 0, 1, 1, 2, 2, 3, 3]
        assert all(isfinite(row["score"]) and row["score"] < 0 for row in scored)
    untrained = records(unigram_scores(edge_case_df, lit(True)))
    assert [(row["n_known"], round(row["base_score"], 6)) for row in untrained] == [
        (0, 0)
    ] * 4
    assert attention_scores(docs.limit(0), lit(False)).count() == 0
    assert unigram_scores(docs.limit(0), lit(False)).count() == 0
