"""Tests for Hilbert curves and for nearest-neighbour recall against brute-force search."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import read_sample_table
from tests.support import make_df, rows_of
from tillflow.llm import jobs
from tillflow.llm.hilbert import hilbert_keys
from tillflow.llm.neighbours import nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, query_stride):
    """Return recall@10, asserting that results are complete, sorted and have exact distances."""
    hits = []
    for query_id in range(0, len(vectors), query_stride):
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        distances[query_id] = np.inf
        neighbours = [row for row in results if row[0] == query_id]
        assert [row[1] for row in neighbours] == list(range(1, 11))
        assert [row[3] for row in neighbours] == pytest.approx(
            [distances[row[2]] for row in neighbours], rel=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda row: (row[3], row[2]))
        hits += [
            row[2] in np.argsort(distances, kind="stable")[:10] for row in neighbours
        ]
    assert len(hits) == len(results)
    return np.mean(hits)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_recall_on_sample(spark, large_dir):
    rows = sorted(
        read_sample_table(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(rows_of(jobs.nearest_embeddings(spark, large_dir)), vectors, 100)
        >= 0.9
    )


def test_low_rank_data_has_narrow_window_and_high_recall_on_all_queries(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12_000, 4)) @ rng.normal(size=(4, 24)) + 1e6
    vectors[::3] = vectors[0]
    df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    result = nearest_neighbours(df, col("vec_id") % 20 == 0, probes=60)
    assert result.window < 400 and result.recall >= 0.97
    assert compute_recall(rows_of(result.neighbours), vectors, 20) >= 0.9


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (5, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = make_df(
        spark,
        VECTOR_SCHEMA,
        rows * 2 + [(10 * i + 10, vec) for i, vec in enumerate(invalid_vectors)],
    )
    df = df.withColumns(
        {name: lit("own") for name in ("rank", "point", "asks", "place")}
    )
    is_query = col("vec_id") % 10 == 0
    assert rows_of(nearest_neighbours(df, is_query).neighbours) == [
        (0, 1, 5, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
    ]
    for subset_df in (df.limit(0), df.filter("vec_id = 0")):
        assert nearest_neighbours(subset_df, is_query).neighbours.count() == 0
