"""Tests for suffix arrays and exact substring deduplication, checked against brute force."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    add_edge_cases,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    records,
    read_sample_texts,
)
from tillflow.llm import jobs, repeats
from tillflow.llm.suffix_arrays import lcp_array, shared_entries, suffix_array


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    start_ranges = [range(len(data) - length + 1) for data in encoded]
    counts = Counter(
        data[pos : pos + length]
        for data, starts in zip(encoded, start_ranges)
        for pos in starts
    )
    for data, starts in zip(encoded, start_ranges):
        removal_mask = bytearray(len(data))
        for pos in starts:
            if counts[data[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 19]), max_size=30
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(fragments):
    data = b"".join(fragments)
    text = np.frombuffer(data, np.uint8)
    order, rank = suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda pos: data[pos:])
    assert rank[order].tolist() == list(range(len(data)))
    suffixes = [data[pos:] for pos in order]
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), 50)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp_array(text, order, 50).tolist() == expected_lcp


def test_merge_finds_keys_shared_across_sorted_runs():
    keys_by_run = [[1, 4, 9], [2], [0, 4], [9, 10], [4, 5]]
    runs = [
        np.array([(key, run_id) for key in keys], [("key", int), ("run", int)])
        for run_id, keys in enumerate(keys_by_run)
    ]
    assert set(shared_entries(runs).tolist()) == {
        (4, 0),
        (4, 2),
        (4, 4),
        (9, 0),
        (9, 3),
    }


@pytest.mark.parametrize(
    "length, shard_bytes", [(200, 1 << 20), (200, 700), (24, 300), (8, 2000)]
)
def test_remove_repeats_matches_brute_force_for_any_shard_size(
    spark, length, shard_bytes
):
    rng = random.Random(2)
    passage = generate_text(1, 120)
    boilerplate = generate_text(2, 25)
    texts = [
        f"{generate_text(i, rng.randrange(40))} {boilerplate} {generate_text(-i - 99, 30)}"
        for i in range(3, 40)
    ]
    texts += [replace_random_words(passage, i, i % 3) for i in range(12)]
    texts += [
        None,
        "",
        "a" * length,
        "b" * (length + 1),
        "ab " * 150,
        "é😀" * 90,
        "\0" * 300,
    ]
    at_threshold = generate_text(50, 99)[:length]
    split_text = generate_text(52, 99)[:length]
    below_threshold = generate_text(51, 99)[: length - 1]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += [split_text[: length // 2], split_text[length // 2 :], split_text]
    deduplicated = collect_by_id(
        repeats.remove_repeats(documents(spark, texts), length, shard_bytes)
    )
    actual = [
        (deduplicated[i]["removed"], deduplicated[i]["kept"]) for i in range(len(texts))
    ]
    assert actual == list(brute_force_remove_repeats(texts, length))


def test_very_long_texts(spark):
    long_text = generate_text(1, 60_000)
    texts = [
        f"{long_text} {long_text[100_000:100_300]}",
        "z" * 150_000,
        long_text[32_600:33_000],
    ]
    deduplicated = collect_by_id(repeats.remove_repeats(documents(spark, texts)))
    assert [
        (deduplicated[i]["removed"], deduplicated[i]["kept"]) for i in range(3)
    ] == list(brute_force_remove_repeats(texts, 200))


def test_job_matches_brute_force_on_sample(spark, small_dir):
    texts = read_sample_texts(small_dir)
    actual = collect_by_id(jobs.repeated_passages(spark, small_dir))
    assert actual.keys() == texts.keys()
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), brute_force_remove_repeats(texts.values(), 200)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert list(actual[doc_id].values()) == [
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        ]


def test_edge_cases(spark):
    docs = documents(spark, [generate_text(1, 80), "short"])
    edge_case_df = add_edge_cases(docs.union(docs))
    deduplicated_df = repeats.remove_repeats(edge_case_df)
    assert deduplicated_df.columns == [*edge_case_df.columns, "kept", "removed"]
    assert sorted(row["kept"] for row in records(deduplicated_df)) == [
        b"",
        b"",
        b"short",
        b"short",
    ]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
