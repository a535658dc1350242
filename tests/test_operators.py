"""Tests comparing the generic operators with brute-force results."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import desc, expr, least, lit, spark_partition_id

from tests.support import make_df, rows_of, settings, get_shuffle_row_counts
from tillflow.operators import constraints, dedup, itemsets, ranking
from tillflow.operators.components import component_roots
from tillflow.operators.gaps import sequence_gaps
from tillflow.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join


@pytest.fixture
def chance():
    return random.Random(0)


def test_first_per_key_sorts_nulls_last_and_treats_null_keys_as_equal(spark):
    rows = [
        ("a", 2, "a"),
        ("a", 1, None),
        ("a", 1, "z"),
        (None, None, "a"),
        (None, 3, "b"),
    ]
    first_df = dedup.first_per_key(
        make_df(spark, "k string, t int, v string", rows), ["k"], ["t"]
    )
    assert rows_of(first_df) == [("a", 1, "z"), (None, 3, "b")]


@pytest.mark.parametrize("rows_per_task", [100, dedup.ROWS_PER_TASK])
def test_distinct_rows_handles_hash_collisions(spark, chance, rows_per_task):
    # Spark's hash functions skip nulls, so ("a", None) and (None, "a") collide.
    values = [None, "", "a", "A", "a "]
    rows = [(chance.choice(values), chance.choice(values)) for _ in range(1000)]
    distinct_df = dedup.distinct_rows(
        make_df(spark, "x string, y string", rows), rows_per_task
    )
    assert Counter(rows_of(distinct_df)) == Counter(set(rows))


@pytest.mark.parametrize("count", [0, 2_000, 20_000])
def test_distinct_rows_bounds_partition_size_as_input_grows(spark, count):
    distinct_df = dedup.distinct_rows(
        spark.range(count, numPartitions=1), rows_per_task=1000
    )
    partition_sizes = Counter(rows_of(distinct_df.select(spark_partition_id())))
    assert partition_sizes.total() == count
    assert max(partition_sizes.values(), default=0) < 1200


def test_distinct_rows_deduplicates_hot_rows_before_shuffle(spark):
    df = spark.range(50_000, numPartitions=4).select(least("id", lit(99)).alias("id"))
    distinct_df = dedup.distinct_rows(df, rows_per_task=10_000)
    assert sorted(row.id for row in distinct_df.collect()) == list(range(100))
    assert sum(get_shuffle_row_counts(distinct_df)) == 99 + 4


@pytest.mark.parametrize("words", [1, dedup.FILTER_WORDS])
def test_only_known_keys_are_removed_even_with_saturated_filter(
    spark, chance, monkeypatch, words
):
    monkeypatch.setattr(dedup, "FILTER_WORDS", words)
    keys = [(a, b) for a in [*"abcdefgh", "", None] for b in [*"abcdefgh", "", None]]
    incoming = chance.sample(keys, 70)
    known = chance.sample(keys, 50)
    dfs = (make_df(spark, "a string, b string", rows) for rows in (incoming, known))
    new_df = dedup.without_known_keys(*dfs, ["a", "b"])
    assert Counter(rows_of(new_df)) == Counter(set(incoming) - set(known))


def test_missing_rows_returns_multiset_difference(spark, chance):
    incoming = [(chance.choice([1, 1, 1, 2, 3, None]),) for _ in range(200)]
    existing = [(1,)] * 7 + [(2,)] * 200 + [(None,), (4,)]
    dfs = (make_df(spark, "x int", rows) for rows in (incoming, existing))
    missing_df = dedup.missing_rows(*dfs, chunk=4)
    assert Counter(rows_of(missing_df)) == Counter(incoming) - Counter(existing)


def test_missing_rows_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(100_000).selectExpr("1 AS x")
    missing_df = dedup.missing_rows(duplicates_df, duplicates_df.limit(1), chunk=100)
    partition_sizes = [
        n for _, n in rows_of(missing_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 99_999
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism


def test_groups_differ_by_values_duplicate_count_or_null_position(spark):
    common = [("same", 1, 2), ("same", None, 3)]
    left = [
        ("pairs", 1, 1),
        ("pairs", 1, 1),
        ("copies", 1, 1),
        ("nulls", None, 1),
        (None, 1, 1),
    ]
    right = [
        ("pairs", 2, 2),
        ("pairs", 2, 2),
        *[("copies", 1, 1)] * 3,
        ("nulls", 1, None),
    ]
    dfs = (
        make_df(spark, "g string, a int, b int", common + rows)
        for rows in (left, right)
    )
    differing_df = dedup.differing_groups(*dfs, "g")
    assert rows_of(differing_df) == [("copies",), ("nulls",), ("pairs",), (None,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", [10**9, 10_000, -1], ids=["whole", "hot_slice", "nothing"]
)
def test_lookup_join_matches_plain_join_at_any_broadcast_limit(spark, how, limit):
    key_expr = "CASE WHEN id % 3 = 0 THEN 2 WHEN id % 7 > 0 THEN id % 1000 END AS k"
    df = spark.range(6000).selectExpr("id", key_expr)
    dim_df = spark.range(0, 2000, 2).selectExpr("nullif(id, 4) AS k", "id * 2 AS v")
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        assert rows_of(lookup_join(df, dim_df, "k", how)) == rows_of(
            df.join(dim_df, "k", how)
        )


def test_lookup_join_keeps_hot_key_spread_across_partitions(spark):
    df = spark.range(30_000, numPartitions=8).selectExpr("IF(id % 3 = 0, 0, id) AS k")
    dim_df = spark.range(30_000).selectExpr("id AS k")
    conf = {
        BROADCAST_LIMIT_SETTING: "50000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        key_partitions = rows_of(
            lookup_join(df, dim_df, "k").select("k", spark_partition_id())
        )
    assert len({partition for key, partition in key_partitions if key == 0}) == 8


def test_running_total_carries_across_range_partitions(spark, chance):
    rows = [
        (row_id, Decimal(chance.choice(["0.01", "0.01", "7.77"])))
        for row_id in range(500)
    ]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    sums = list(accumulate(value for _, value in sorted_rows))
    expected = [(*row, i + 1, sums[i], sums[-1]) for i, row in enumerate(sorted_rows)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = make_df(spark, "id int, v decimal(20,2)", rows)
        assert rows_of(ranking.running_total(df, "v", [desc("v"), "id"])) == sorted(
            expected
        )


def test_percentiles_are_exact(spark, chance):
    groups = {
        size: sorted(chance.choices(range(-40, 40), k=size))
        for size in (1, 2, 99, 100, 301)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    histogram_df = make_df(spark, "g int, v long", rows).groupBy("g", "v").count()
    result_df = ranking.exact_percentiles(
        histogram_df, "g", "v", {"a": 1, "b": 50, "c": 99}, block=7
    )
    assert rows_of(result_df) == [
        (size, *(values[-(-size * percent // 100) - 1] for percent in (1, 50, 99)))
        for size, values in groups.items()
    ]


def test_gaps_are_found_within_and_across_blocks(spark, chance):
    sequences = {group: sorted(chance.sample(range(-20, 100), 40)) for group in (0, 1)}
    rows = [
        (group, pos, -pos)
        for group, positions in sequences.items()
        for pos in positions
    ] * 2
    gaps_df = sequence_gaps(
        make_df(spark, "g int, at long, c int", rows), "g", "at", "c", block_bits=2
    )
    assert rows_of(
        gaps_df.selectExpr("g", "before.at AS a", "after.at AS b", "after.c")
    ) == [
        (group, low, high, -high)
        for group, positions in sequences.items()
        for low, high in pairwise(positions)
        if high - low > 1
    ]


def test_connected_components_handle_long_chains_cycles_and_stars(spark, chance):
    nodes = chance.sample(range(1000), 500)
    chain = nodes[:300]
    cycle = nodes[300:340]
    star = nodes[340:]
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, cycle[0]]),
        *((star[0], v) for v in star),
    ]
    roots_df = component_roots(
        make_df(spark, "a int, b int", [*edges, (2000, None)]), "a", "b"
    )
    expected = [
        (v, min(group))
        for group in (chain, cycle, star)
        for v in group
        if v != min(group)
    ]
    assert rows_of(roots_df) == sorted(expected)


def make_baskets(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return itemsets.Baskets.of(
        make_df(spark, "number long, item string", rows), "number", "item"
    )


@pytest.mark.parametrize(("min_baskets", "tile"), [(1, 4), (3, 4), (5, 2), (3, 1000)])
def test_pair_counts_are_exact_for_baskets_of_any_size(
    spark, chance, min_baskets, tile
):
    products = [f"p{i}" for i in range(40)]
    sizes = [40, 40, 25, 18, 18, *chance.choices(range(1, 9), k=60)]
    baskets = [sorted(chance.sample(products, size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))

    pairs_df = itemsets.frequent_pairs(make_baskets(spark, baskets), min_baskets, tile)
    assert rows_of(pairs_df) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


def test_frequent_pairs_probes_large_baskets_instead_of_expanding(spark):
    # Expanding the two baskets that contain all 200,000 items would generate 40 billion pairs.
    df = spark.range(200_000).selectExpr(
        "explode(array(-1, -2, id div 2)) AS basket", "id"
    )
    pairs_df = itemsets.frequent_pairs(
        itemsets.Baskets.of(df, "basket", "id"), min_baskets=3
    )
    assert rows_of(pairs_df.groupBy(expr("item_b - item_a"), "baskets").count()) == [
        (1, 3, 100_000)
    ]


def test_frequent_itemsets_of_every_size_are_found(spark, chance):
    products = list("abcdefghijkl")
    baskets = [
        products,
        *[products[:6]] * 4,
        *(sorted(chance.sample(products, 4)) for _ in range(40)),
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, 13)
        for items in combinations(basket, size)
    )
    result_df = itemsets.frequent_itemsets(make_baskets(spark, baskets), min_baskets=4)
    assert rows_of(result_df) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 4
    )


def test_enforce_schema_rejects_rows_with_lossy_casts(spark):
    rows = [
        (1, Decimal("1.50")),
        (None, None),
        (2**31, Decimal(1)),
        (2, Decimal("1.505")),
    ]
    df = make_df(spark, "id long, price decimal(9,3)", rows)
    valid_df, rejected_df = constraints.enforce_schema(
        df, {"price": "decimal(8,2)", "id": "int"}
    )
    assert valid_df.dtypes == [("price", "decimal(8,2)"), ("id", "int")]
    assert rows_of(valid_df) == [(Decimal("1.50"), 1), (None, None)]
    assert rows_of(rejected_df) == sorted(rows[2:])


def test_enforce_schema_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="price"):
        constraints.enforce_schema(spark.range(1), {"id": "int", "price": "int"})
