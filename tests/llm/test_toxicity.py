"""Tests for the toxicity classifier on held-out documents. All insults here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, lit

from tests.llm.corpora import (
    add_edge_cases,
    collect_by_id,
    documents,
    generate_text,
    records,
    read_sample_table,
)
from tests.support import make_df, rows_of
from tillflow.llm import convnet, jobs
from tillflow.llm.toxicity import calibrate_thresholds, drop_toxic, score_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        f"{generate_text(i, 40, 300)} {'Blorf!' * (i % 4 == 0)} {generate_text(i + 999, 9, 300)}"
        for i in range(400)
    ]
    return texts, make_df(
        spark, LABEL_SCHEMA, [(i, int(i % 4 == 0)) for i in range(400)]
    )


def test_held_out_accuracy_on_sample_data(spark, large_dir):
    scores_by_id = collect_by_id(jobs.toxicity_scores(spark, large_dir))
    assert len(scores_by_id) == len(read_sample_table(large_dir, "documents"))
    assert all(
        row["predicted"] == (0.5 <= row["score"] <= 1) for row in scores_by_id.values()
    )
    labelled_scores = [
        (scores_by_id[row["doc_id"]], row["toxic"])
        for row in read_sample_table(large_dir, "labels")
    ]
    for decision_col in ("predicted", "rejected"):
        false_positive_rate, true_positive_rate = (
            np.mean(
                [
                    row[decision_col]
                    for row, label in labelled_scores
                    if row["held_out"] and label == target
                ]
            )
            for target in (0, 1)
        )
        assert false_positive_rate < 0.01 and true_positive_rate > 0.9


def test_wide_conv_filters_learn_word_order():
    rng = random.Random(0)
    labels = np.array([rng.randrange(2) for _ in range(4000)])
    phrases = ["grelk you", "you grelk"]
    texts = pa.array(
        f"{generate_text(i, 3, 9)} {phrases[label]} {generate_text(i + 9999, 2, 9)}"
        for i, label in enumerate(labels)
    )
    vocabulary = pa.table(convnet.count_hashes(texts[:3500], labels[:3500])).sort_by(
        "hash"
    )
    encoded = [
        doc.as_buffer()
        for doc in convnet.encode(texts[:3500], vocabulary["hash"].to_numpy())
    ]
    model = convnet.train(vocabulary, encoded, labels[:3500], np.ones(2), seed=0)
    assert np.mean((model.probabilities(texts[3500:]) > 0.5) == labels[3500:]) > 0.95


def test_scores_depend_only_on_text(spark, labelled):
    texts, labels_df = labelled
    docs_df = documents(spark, texts + texts[:8]).withColumn(
        "lang", col("doc_id").cast("string")
    )
    scores_by_id = collect_by_id(score_toxicity(docs_df, labels_df, sample_docs=100))
    assert [scores_by_id[400 + i]["score"] for i in range(8)] == [
        scores_by_id[i]["score"] for i in range(8)
    ]
    assert [i for i in range(400) if scores_by_id[i]["rejected"]] == list(
        range(0, 400, 4)
    )


def test_training_is_independent_of_row_order_and_partitioning(spark, labelled):
    texts, labels_df = labelled
    docs_df = documents(spark, texts)
    repartitioned_df = docs_df.repartition(7).sortWithinPartitions(desc("doc_id"))
    assert rows_of(score_toxicity(repartitioned_df, labels_df)) == rows_of(
        score_toxicity(docs_df, labels_df)
    )


def test_thresholds_are_calibrated_per_language(spark):
    rows = [
        ("de", 1, 0.31),
        ("de", 0, 0.1),
        ("fr", 1, 0.9),
        ("fr", 0, 0.71),
        ("en", 0, 0.1),
    ] * 20
    labelled_scores_df = make_df(
        spark, "lang string, toxic int, score double", [*rows, ("es", 1, 0.05)]
    )
    assert rows_of(calibrate_thresholds(labelled_scores_df)) == [
        ("de", 0.3),
        ("en", 0.5),
        ("es", 0.5),
        ("fr", 0.72),
    ]


def test_handles_edge_case_rows(spark, labelled):
    texts, labels_df = labelled
    long_text = generate_text(1, 150_000, 300)
    docs_df = documents(spark, [*texts, None, "", long_text, f"{long_text} blorf"])
    docs_df = docs_df.withColumn("lang", lit(None))
    edge_case_df = add_edge_cases(docs_df.union(docs_df))
    labels_df = labels_df.union(labels_df).union(
        make_df(spark, LABEL_SCHEMA, [(None, 1), (400, None), (401, 7)])
    )
    filtered_df = drop_toxic(edge_case_df, labels_df)
    assert filtered_df.columns == edge_case_df.columns
    assert rows_of(filtered_df.filter("doc_id >= 400").select("doc_id")) == sorted(
        [(400,), (401,), (402,)] * 2
    )
    assert not any(
        row["rejected"] for row in records(score_toxicity(docs_df, labels_df.limit(0)))
    )
    assert drop_toxic(docs_df.limit(0), labels_df).count() == 0
