"""Exact frequent itemset mining for baskets of any size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    pmod,
    sort_array,
    xxhash64,
)

from tillflow.operators.joins import lookup_join
from tillflow.operators.ranking import top_k_per_group
from tillflow.operators.reshape import union_all
from tillflow.workspace import delete_materialized, materialize

# Approximate items per tile. A task generates at most about TILE x TILE pairs at a time.
TILE = 128

_PAIR = ("item_a", "item_b")


@dataclass(frozen=True)
class Baskets:
    """Materialized (``basket``, ``item``) rows, per-item basket counts and summary statistics."""

    members: DataFrame
    items: DataFrame
    count: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, basket_col: str, item_col: str) -> "Baskets":
        """Build baskets from a basket column and an item column, ignoring nulls and duplicates."""
        pairs = df.select(col(basket_col).alias("basket"), col(item_col).alias("item"))
        members = materialize(
            pairs.filter("basket IS NOT NULL AND item IS NOT NULL").distinct()
        )
        items = materialize(members.groupBy("item").agg(F.count("*").alias("baskets")))
        sizes = members.groupBy("basket").count()
        return cls(
            members,
            items,
            *sizes.selectExpr("count(*)", "coalesce(max(count), 0)").first(),
        )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR).agg(F.count("*").alias("baskets"))


def _pairs_in_small_baskets(members: DataFrame) -> DataFrame:
    baskets = members.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.selectExpr("items", "posexplode(items) AS (at, item_a)")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, at + 2, size(items))) AS item_b"
    )


def _pairs_in_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs for large baskets by cross-joining tiles of about ``tile_size`` items."""
    tiles = (
        members.withColumn("tiles", ceil(col("size") / tile_size))
        .groupBy("basket", "tiles", pmod(xxhash64("item"), "tiles").alias("own"))
        .agg(collect_list("item").alias("items"))
        .withColumn("other", expr("explode(sequence(0L, tiles - 1))"))
    )
    left = tiles.selectExpr("basket", "own AS x", "other AS y", "items AS items_a")
    right = tiles.selectExpr("basket", "other AS x", "own AS y", "items AS items_b")
    # A sort-merge join shuffles both sides, distributing a basket's tile pairs across the cluster.
    return (
        left.join(right.hint("merge"), ["basket", "x", "y"])
        .selectExpr("explode(items_a) AS item_a", "items_b")
        .selectExpr("item_a", "explode(items_b) AS item_b")
        .filter("item_a < item_b")
    )


def _probe(
    candidates: DataFrame, probed: DataFrame, side: str, held: DataFrame
) -> DataFrame:
    """Emit a candidate pair for each basket with one item in ``probed`` and the other in ``held``."""
    (other,) = set(_PAIR) - {side}
    probes = lookup_join(
        candidates, probed.selectExpr("basket", f"item AS {side}"), side
    )
    partners = held.selectExpr("basket", f"item AS {other}")
    return probes.join(partners, ["basket", other], "left_semi").selectExpr(
        *_PAIR, "1L AS baskets"
    )


def _count_with_large_baskets(
    members: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Return pair counts that are exact for every pair in at least ``min_baskets`` baskets.

    Such a pair must also occur outside the ``min_baskets - 1`` largest baskets of either item (the
    prefix filter of Chaudhuri et al., 2006). Those baskets skip pair generation and are only probed
    for candidates found elsewhere, so even a basket containing every item is cheap to process.
    """
    sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(sizes.filter(col("size") > tile_size))
    small_members = lookup_join(members, large_baskets, "basket", "left_anti")
    large_members = materialize(lookup_join(members, large_baskets, "basket"))
    largest_first = [desc("size"), "basket"]
    probed = materialize(
        top_k_per_group(large_members, min_baskets - 1, ["item"], largest_first)
    )
    prefix_members = large_members.join(probed, ["basket", "item"], "left_anti")

    pairs = _pairs_in_small_baskets(small_members).union(
        _pairs_in_tiles(prefix_members, tile_size)
    )
    candidates = materialize(_count_pairs(pairs))
    counts = [
        candidates,
        _probe(candidates, probed, "item_a", held=large_members),
        _probe(candidates, probed, "item_b", held=prefix_members),
    ]
    return union_all(counts).groupBy(*_PAIR).agg(F.sum("baskets").alias("baskets"))


def frequent_pairs(
    baskets: Baskets, min_baskets: int, tile_size: int = TILE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose support (``baskets``) is at least ``min_baskets``.

    Infrequent items are pruned first. Baskets of up to ``tile_size`` items are expanded into pairs
    locally, which keeps the work linear in the row count. Larger baskets use prefix filtering and
    tiling, which also gives exact counts.
    """
    frequent_items = baskets.items.filter(col("baskets") >= min_baskets).select("item")
    members = lookup_join(baskets.members, frequent_items, "item", "left_semi")
    if baskets.largest <= tile_size:
        pairs = _count_pairs(_pairs_in_small_baskets(members))
    else:
        pairs = _count_with_large_baskets(members, min_baskets, tile_size)
    return pairs.filter(col("baskets") >= min_baskets)


def _extend(frontier: DataFrame, partners: DataFrame) -> DataFrame:
    """Extend each itemset by each of its ``options``, keeping options that pair with the new item.

    Repartitions first so that itemsets from one very large basket do not skew a single task.
    The rows are small, so Spark would coalesce them without an explicit partition count.
    """
    num_partitions = int(frontier.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = frontier.repartition(num_partitions, "items", "options")
    exploded = repartitioned.withColumn("item", explode("options"))
    return lookup_join(exploded, partners, "item", "left").select(
        array_append("items", col("item")).alias("items"),
        array_intersect("partners", "options").alias("options"),
        "baskets",
    )


def frequent_itemsets(
    baskets: Baskets, min_baskets: int, tile_size: int = TILE
) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least ``min_baskets`` baskets.

    Each row has the sorted ``items`` and their support, ``baskets``. Each iteration extends the
    itemsets by one item that forms a frequent pair with every member. Baskets are stored as arrays
    of the items in frequent pairs (at most ``rows / min_baskets``), and identical baskets are
    grouped. MLlib's FP-growth is not used because a basket with a few hundred frequent items causes
    a stack overflow on the executors.
    """
    pairs = materialize(frequent_pairs(baskets, min_baskets, tile_size))
    results = [pairs.select(array(*_PAIR).alias("items"), "baskets")]

    by_first_item = pairs.groupBy(col("item_a").alias("item"))
    partners = materialize(by_first_item.agg(collect_list("item_b").alias("partners")))
    paired_items = results[0].select(explode("items").alias("item")).distinct()
    empty_sets = (
        lookup_join(baskets.members, paired_items, "item", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("options"))
        .filter("size(options) > 2")
        .groupBy("options")
        .agg(F.count("*").alias("baskets"))
        .withColumn("items", F.slice("options", 1, 0))
    )
    singletons = _extend(empty_sets, partners).filter("size(options) > 1")
    frontier = _extend(singletons, partners).filter("size(options) > 0")
    candidates = materialize(_extend(frontier, partners))
    while True:
        support = candidates.groupBy("items").agg(
            F.sum("baskets").alias("baskets"),
            expr("sum(baskets) FILTER (WHERE size(options) > 0) AS with_options"),
        )
        frequent = materialize(support.filter(col("baskets") >= min_baskets))
        results.append(frequent.drop("with_options"))
        prefixes = frequent.filter(col("with_options") >= min_baskets).select("items")
        if prefixes.isEmpty():
            delete_materialized(candidates)
            return union_all(results)
        frontier = lookup_join(
            candidates.filter("size(options) > 0"), prefixes, "items", "left_semi"
        )
        previous = candidates
        candidates = materialize(_extend(frontier, partners))
        delete_materialized(previous)
