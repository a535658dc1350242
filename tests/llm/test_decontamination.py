"""Tests for benchmark decontamination. The items and their edited copies are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    add_edge_cases,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    read_sample_table,
    read_sample_texts,
)
from tests.support import make_df, rows_of
from tillflow.llm import jobs
from tillflow.llm.alignment import GAP, MATCH, MISMATCH, find_best_alignments
from tillflow.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)


def smith_waterman(pattern, text, band=None):
    best_score, prev_row = 0, [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern):
        row = [0]
        for j, text_word in enumerate(text):
            match_score = MATCH if pattern_word == text_word else MISMATCH
            cell = max(
                0, prev_row[j] + match_score, prev_row[j + 1] + GAP, row[j] + GAP
            )
            row.append(cell if band is None or 0 <= j - i < band else 0)
        best_score, prev_row = max(best_score, *row), row
    return best_score


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", list(enumerate(items)))


def test_batched_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 4, (200, 12))
    windows = rng.integers(0, 4, (200, 18))
    expected = [smith_waterman(*pair, band=7) for pair in zip(patterns, windows)]
    assert find_best_alignments(patterns, windows)[0].tolist() == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 600])
def test_find_leaks_matches_all_pairs_alignment(spark, part_bytes):
    rng = random.Random(0)
    items = [generate_text(i, 30 + 4 * i) for i in range(8)]
    texts = []
    for i in range(60):
        words = replace_random_words(items[i % 8], i, i % 6).split()
        for _ in range(i % 3):
            del words[rng.randrange(len(words))]
            words.insert(rng.randrange(len(words)), "added")
        leak = " ".join(words[: 6 if i % 5 == 0 else None])
        texts.append(
            f"{generate_text(100 + i, i % 4 * 20)} {leak} {generate_text(200 + i, i % 2)}"
        )
    scores = [
        (doc_id, item_id, smith_waterman(item.split(), text.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, items), part_bytes=part_bytes
    )
    expected = [row for row in scores if row[2] >= 13 * MATCH]
    assert (
        rows_of(leaks_df.select("doc_id", "item_id", "score")) == expected
        and len(expected) == 48
    )


def test_job_flags_exact_leaks_without_weak_matches_on_sample(spark, medium_dir):
    items = [
        " ".join(row["text"].split())
        for row in read_sample_table(medium_dir, "benchmark")
    ]
    texts = {
        doc_id: " ".join(text.split())
        for doc_id, text in read_sample_texts(medium_dir).items()
    }
    actual = collect_by_id(jobs.benchmark_leaks(spark, medium_dir))
    assert actual.keys() == texts.keys()
    exact_match_ids = [
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    ]
    assert exact_match_ids and all(
        actual[doc_id]["similarity"] == 1 for doc_id in exact_match_ids
    )
    for doc_id, row in actual.items():
        if row["contaminated"]:
            assert (
                smith_waterman(items[row["item_id"]].split(), texts[doc_id].split())
                >= 8 * MATCH
            )


def test_edge_cases(spark):
    long_item = generate_text(1, 500)
    item = generate_text(2, 20)
    items = benchmark(spark, [None, "", "two words", long_item, item, item])
    texts = [
        None,
        "",
        "two words",
        f"{generate_text(3, 200_000)} {item.upper().replace(' ', ', ')}!",
    ]
    texts += [
        " ".join(long_item.split()[250:270]),
        *(" ".join(item.split()[start : start + 7]) for start in (0, 7)),
    ]
    docs = documents(spark, texts)
    edge_case_df = add_edge_cases(docs.union(docs))
    flagged_df = (
        flag_contaminated(edge_case_df, items)
        .filter("contaminated")
        .select("doc_id", "n_items", "item_id")
    )
    assert rows_of(flagged_df) == sorted([(3, 2, 4), (4, 1, 3)] * 2)
    assert rows_of(
        find_leaks(docs, items).filter("item_id = 4").select("end_word")
    ) == [(200_020,)]
    clean_df = drop_contaminated(edge_case_df, items)
    assert (clean_df.columns, clean_df.count()) == (edge_case_df.columns, 10)
    assert drop_contaminated(docs, items.limit(0)).count() == len(texts)
    assert flag_contaminated(docs.limit(0), items).count() == 0
