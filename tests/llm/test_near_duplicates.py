"""Tests for near-duplicate clustering, checked against all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    add_edge_cases,
    documents,
    replace_random_words,
    generate_text,
    records,
    read_sample_texts,
    tokenize,
)
from tests.support import make_df, rows_of
from tillflow.llm import jobs
from tillflow.llm.linking import LINK_SCHEMA, find_roots
from tillflow.llm.minhash import shingle_sets, minhash_signatures
from tillflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)


def brute_force_clusters(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        if left_set and 100 * len(left_set & right_set) >= 80 * len(
            left_set | right_set
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    )


@pytest.mark.parametrize("width, block_docs", [(2, 256), (5, 8)])
def test_clusters_match_brute_force(spark, width, block_docs):
    base_text = generate_text(1, 150)
    prefix = generate_text(2, 12)
    words = [f"w{i}" for i in range(200)]
    texts = [replace_random_words(base_text, i, i % 7) for i in range(90)]
    texts += [f"{prefix} {generate_text(i, i % 4)}" for i in range(100, 160)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        None,
        "",
        " ",
        "one",
        "ONE",
        "É",
        "é",
        "one one one one one one",
        "a b",
        "a\nb",
    ]
    clusters_df = duplicate_classes(
        documents(spark, texts), SimilarityConfig(width, block_docs=block_docs)
    )
    assert rows_of(clusters_df) == brute_force_clusters(dict(enumerate(texts)), width)


def test_links_pairs_at_threshold_but_not_below(spark):
    def make_text(pair_id, num_shingles):
        return " ".join(f"p{pair_id}w{i}" for i in range(num_shingles + 4))

    texts = [
        make_text(pair_id, size)
        for pair_id in range(300)
        for size in (100, 80 - pair_id % 2)
    ]
    actual = records(duplicate_classes(documents(spark, texts)))
    assert sorted(row["doc_id"] for row in actual if not row["kept"]) == list(
        range(1, 600, 4)
    )


def test_minhash_collisions_have_binomial_mean_and_variance():
    texts = [
        " ".join(f"p{n}w{i}" for i in range(size))
        for n in range(2000)
        for size in (50, 40)
    ]
    signatures = minhash_signatures(shingle_sets(pa.array(texts), 1), 128, seed=0)
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.8, rel=0.01)
    assert matches.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.15)


def test_chain_spanning_multiple_tasks_has_single_root(spark):
    ids = np.random.default_rng(0).permutation(300).tolist()
    edges_df = make_df(spark, LINK_SCHEMA, list(zip(ids, ids[1:]))).repartition(6)
    assert rows_of(find_roots(edges_df, links_per_task=40)) == [
        (i, 0) for i in range(1, 300)
    ]


def test_job_matches_brute_force_on_sample(spark, small_dir):
    actual = rows_of(jobs.near_duplicate_classes(spark, small_dir))
    assert actual == brute_force_clusters(read_sample_texts(small_dir), 2)


def test_edge_cases(spark):
    long_text = generate_text(1, 200_000)
    docs = documents(
        spark,
        [
            long_text,
            replace_random_words(long_text, 1, 500),
            long_text[:400_000],
            None,
            None,
        ],
    )
    edge_case_df = add_edge_cases(docs.union(docs))
    deduplicated_df = drop_near_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert rows_of(deduplicated_df.select("doc_id")) == [(0,), (2,), (3,), (4,)]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
