"""Tests for source mixing: target sizes, whole-document upsampling and Pareto sampling."""

from collections import defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    add_edge_cases,
    collect_by_id,
    generate_text,
    records,
    read_sample_table,
    tokenize,
)
from tests.support import make_df, get_physical_plan, rows_of
from tillflow.llm import jobs
from tillflow.llm.mixing import apply_mix, cycled_weights, plan_mix


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(plan, docs):
    rows_by_source = defaultdict(list)
    assert len(plan) == len(docs)
    for doc in docs:
        row = plan[doc["doc_id"]]
        assert row["size"] == len(tokenize(doc["text"]))
        assert 0 <= row["copies"] <= 3 and row["taken"] == row["copies"] * row["size"]
        rows_by_source[doc["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(row["source_size"] == sizes[source] for row in rows)
        assert [row["target"] for row in rows] == pytest.approx([target] * len(rows))
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )


def test_job_meets_source_targets_on_sample(spark, medium_dir):
    plan = jobs.source_mix(spark, medium_dir)
    assert_meets_targets(
        collect_by_id(plan), read_sample_table(medium_dir, "documents")
    )
    assert "Python" not in get_physical_plan(plan)


def test_plan_redistributes_excess_from_capped_sources_and_is_deterministic(
    spark, no_broadcast
):
    counts = {"": 2, "B": 300, "a": 30, "é": 55, "\uffff": 40, "😀": 9, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, generate_text(i, i % 23), "en", source) for i, source in enumerate(sources)
    ]
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, (-1, None, None, "blank"), (-2, generate_text(0, 900), "en", "B")],
    )
    plan = collect_by_id(plan_mix(docs, cycled_weights(docs, [5, 2, 1])))
    assert_meets_targets(plan, records(docs))
    assert (
        collect_by_id(plan_mix(docs.repartition(7), cycled_weights(docs, [5, 2, 1])))
        == plan
    )


def test_sampling_follows_inclusion_probabilities(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'web' AS source"
    )
    priority = get(lit([1, 4, 64]), (col("doc_id") % 3).cast("int"))
    plan = collect_by_id(
        plan_mix(docs, cycled_weights(docs, [1]), share=5 / 3, priority=priority)
    )
    for remainder, inclusion_prob in enumerate([0.2, 0.8, 1]):
        assert plan[remainder]["inclusion"] == pytest.approx(inclusion_prob)
        mean_copies = np.mean(
            [plan[doc_id]["copies"] for doc_id in range(remainder, 12_000, 3)]
        )
        assert mean_copies == pytest.approx(1 + inclusion_prob, abs=0.02)
    assert sum(row["copies"] for row in plan.values()) == 20_000


def test_edge_cases(spark):
    rows = [(1, "a b", "en", "small")] * 2 + [
        (2, generate_text(1, 200_000), "en", "unweighted")
    ]
    edge_case_df = add_edge_cases(make_df(spark, DOCUMENT_SCHEMA, rows))
    weights = make_df(
        spark, "source string, weight double", [("small", 1.0), ("absent", 9.0)]
    )
    mixed_df = apply_mix(edge_case_df, plan_mix(edge_case_df, weights))
    assert mixed_df.columns == edge_case_df.columns
    assert rows_of(mixed_df.select("doc_id", "copies")) == [(1, "own")] * 6
    assert (
        plan_mix(
            edge_case_df.limit(0), cycled_weights(edge_case_df.limit(0), [1])
        ).count()
        == 0
    )
