"""Tests that shard assignment is balanced and deterministic, with contiguous slots."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    add_edge_cases,
    collect_by_id,
    documents,
    generate_text,
    records,
    read_sample_texts,
)
from tests.support import get_physical_plan, rows_of
from tillflow.llm import jobs
from tillflow.llm.sharding import assign_shards, write_shards


def shard_bytes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_job_balances_shards_and_colocates_duplicates_on_sample(spark, large_dir):
    sharded_df = jobs.balanced_shards(spark, large_dir)
    actual = collect_by_id(sharded_df)
    texts = read_sample_texts(large_dir)
    shard_by_text = {}
    assert actual.keys() == texts.keys() and "Python" not in get_physical_plan(
        sharded_df
    )
    for doc_id, text in texts.items():
        row, data = actual[doc_id], text.encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert shard_by_text.setdefault(text, row["shard"]) == row["shard"]
    sizes = shard_bytes(actual.values())
    assert sizes == pytest.approx(
        dict.fromkeys(range(8), sum(sizes.values()) / 8), rel=0.03
    )


def test_hot_key_is_split_across_shards_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [
            generate_text(0, 30) if i % 2 else generate_text(i, i % 50)
            for i in range(6000)
        ],
    )
    actual = collect_by_id(assign_shards(docs, 5))
    sizes = shard_bytes(actual.values())
    assert sizes == pytest.approx(
        dict.fromkeys(range(5), sum(sizes.values()) / 5), rel=0.02
    )
    assert collect_by_id(assign_shards(docs.repartition(11), 5)) == actual


def test_edge_cases_and_write_round_trip(spark, tmp_path):
    docs = documents(spark, [None, "", "é", generate_text(1, 200_000)])
    sharded_df = assign_shards(add_edge_cases(docs.union(docs)), 8)
    rows = records(sharded_df)
    assert (
        sorted(row["size"] for row in rows)[:6] == [1, 1, 1, 1, 3, 3] and len(rows) == 8
    )
    assert set(shard_bytes(rows)) <= set(range(8))
    assert {(row["key"], row["range"]) for row in rows} == {("own", "own")}
    assert assign_shards(docs.limit(0), 8).count() == 0

    output_df = sharded_df.select("doc_id", "text", "slot", "shard")
    write_shards(output_df, str(tmp_path / "shards"))
    assert rows_of(spark.read.parquet(str(tmp_path / "shards"))) == rows_of(output_df)


def test_physical_plan_contains_each_range_boundary_once(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    boundary_counts = Counter(
        re.findall(r"\b[0-9A-F]{16}\b", get_physical_plan(assign_shards(docs, 2)))
    )
    assert set(boundary_counts.values()) == {1}
