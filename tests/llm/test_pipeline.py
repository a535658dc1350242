"""Tests for each corpus pipeline stage. The toxic word and the benchmark item are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    add_edge_cases,
    replace_random_words,
    generate_text,
    records,
)
from tests.support import make_df
from tillflow.llm.__main__ import main
from tillflow.llm.frames import stored

BENCHMARK_TEXT = generate_text(9000, 30)
TOXIC = set(range(0, 200, 5))
COPIES = {200, 201}
LEAKS = {202}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        f"{generate_text(i, 100, 300)} {'blorf' * (i in TOXIC)}" for i in range(200)
    ]
    texts += [
        texts[1],
        replace_random_words(texts[2], 0, 1),
        f"{generate_text(202, 50, 300)} {replace_random_words(BENCHMARK_TEXT, 0, 3)}",
        None,
        "",
    ]
    rows = [
        (doc_id, text, "en", ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": make_df(spark, DOCUMENT_SCHEMA, []),
        "labels": make_df(
            spark, "doc_id long, toxic int", [(i, int(i in TOXIC)) for i in range(150)]
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(0, BENCHMARK_TEXT)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return add_edge_cases(make_df(spark, DOCUMENT_SCHEMA, [*rows, rows[3]])), str(
        corpus_dir
    )


def test_each_stage_drops_only_expected_documents(spark, corpus):
    docs, corpus_dir = corpus
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, corpus_dir))
        id_counts[name] = Counter(row["doc_id"] for row in records(docs))

    non_toxic_ids = set(range(205)) - TOXIC
    assert set(id_counts["toxicity"]) == non_toxic_ids
    assert id_counts["near_duplicates"] == Counter(non_toxic_ids - COPIES)
    assert id_counts["decontamination"] == Counter(non_toxic_ids - COPIES - LEAKS)
    assert (
        set(id_counts["mixing"]) < set(id_counts["decontamination"])
        and id_counts["sharding"] == id_counts["mixing"]
    )
    source_counts = Counter(doc_id % 3 for doc_id in id_counts["mixing"].elements())
    assert [
        source_counts[i] / source_counts.total() for i in range(3)
    ] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.02)


def test_job_runs_from_command_line(spark, small_dir, tmp_path):
    main(["url_verdicts", small_dir, str(tmp_path / "result")])
    assert "verdict" in spark.read.parquet(str(tmp_path / "result")).columns


def test_empty_input_produces_no_shards(spark, corpus):
    sharded_df = corpus_pipeline.run(spark, corpus[1])
    assert (sharded_df.columns[-3:], sharded_df.count()) == (
        ["size", "shard", "slot"],
        0,
    )
