"""Near-duplicate clustering using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are linked up front, and only the smallest id is compared.
2. Each document is indexed under every coordinate-value pair of its signature. A pair that collides
   in ``needed`` posting lists still collides once if each skips its ``needed - 1`` longest lists,
   so only the remaining lists (the prefix) are joined. This prunes the long lists from boilerplate.
3. Prefix lists that start with the same document are merged into one family. Within a family,
   collisions in the prefix lists generate candidate pairs, and matches in the skipped lists are
   counted from one-byte signature fingerprints (``marks``). Documents in a pair that meets the
   match threshold are retained, and their links are verified against the full shingle sets.
4. A large family is split into tiles. Two random partitionings run first, at linear cost, and
   connect any dense cluster of near duplicates. All other block pairs are then compared, skipping
   those within the family's largest component. No pair is lost, and tasks emit only spanning links.

See Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches"
(2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillflow.llm.arrays import (
    Batches,
    blocks,
    group_batches_by_key,
    numbers,
    pack_bytes,
    pack_lists,
    unpack_bytes,
    unpack_lists,
)
from tillflow.llm.frames import spread, stored, select_texts, exclude_docs
from tillflow.llm.linking import LINK_SCHEMA, find_roots, to_star_links
from tillflow.llm.minhash import (
    required_matches,
    pairwise_intersection_sizes,
    shingle_sets,
    minhash_signatures,
)
from tillflow.operators.dedup import bloom_prefilter
from tillflow.schemas import to_ddl

# When sizing blocks, a long document takes one slot per this many shingles.
_SHINGLES_PER_SLOT = 2048

_PAIRS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and search parameters for near-duplicate detection.

    A pair exactly at the Jaccard similarity ``threshold`` is missed with probability at most
    ``miss_rate``, and more similar pairs far less often. ``block_docs`` bounds the work per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6
    block_docs: int = 256
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def needed(self) -> int:
        """The match threshold: the minimum number of equal coordinates between two signatures."""
        return required_matches(self.coordinates, self.threshold, self.miss_rate)


def _sketch(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for block in blocks(batches, "text"):
        sets = shingle_sets(block["text"], similarity.shingle_words)
        tokens = minhash_signatures(
            sets, similarity.coordinates, similarity.seed
        ).ravel()
        offsets = np.arange(len(sets) + 1) * similarity.coordinates
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "signature": pack_lists(tokens.view(np.int64), offsets),
                "marks": pack_bytes(tokens.astype(np.uint8), offsets),
            }
        )


def _equal_set_links(sketches: DataFrame) -> DataFrame:
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("root"), count("*").alias("docs")
    )
    members = sketches.join(stored(groups.filter("docs > 1")), "digest")
    return members.filter("doc_id <> root").select(col("doc_id").alias("node"), "root")


def _family_members(
    sketches: DataFrame, duplicate_ids: DataFrame, needed: int
) -> DataFrame:
    """Return one row per document and family with its prefix tokens, excluding exact duplicates.

    Duplicates are excluded last so that fingerprints are shuffled instead of full signatures.
    """
    unique_docs = exclude_docs(
        sketches.select("doc_id", "marks", "n_shingles"), duplicate_ids
    )
    postings = sketches.select("doc_id", explode("signature").alias("token"))
    token_stats = postings.groupBy("token").agg(
        count("*").alias("docs"), F.min("doc_id").alias("head")
    )
    shared_postings = postings.join(stored(token_stats.filter("docs > 1")), "token")
    lists_by_length = sort_array(collect_set(struct("docs", "token", "head")))
    prefixes = (
        shared_postings.repartition("doc_id")
        .groupBy("doc_id")
        .agg(lists_by_length.alias("lists"))
        .filter(size("lists") >= needed)
        .select(
            "doc_id", F.slice("lists", 1, size("lists") - needed + 1).alias("prefix")
        )
    )
    family = explode(array_distinct("prefix.head"))
    return (
        prefixes.join(unique_docs, "doc_id")
        .withColumn("family", family)
        .select(
            *("family", "doc_id", "marks"),
            F.filter("prefix", lambda x: x["head"] == col("family")).token.alias(
                "tokens"
            ),
            ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("places"),
        )
    )


def _tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    for tile_batches in group_batches_by_key(batches, "family", "row", "column"):
        first, *rest = tile_batches
        yield pa.concat_batches([first, *rest]) if rest else first


def _retain_matching(batches: Batches, needed: int) -> Batches:
    """Keep each tile's rows that match another component's row in ``needed`` or more coordinates."""
    for tile in _tiles(batches):
        tokens, offsets = unpack_lists(tile["tokens"])
        component_ids = numbers(tile["component"])
        has_collision = pairwise_intersection_sizes(tokens, np.diff(offsets)) > 0
        candidate_pairs = np.argwhere(
            has_collision & (component_ids[:, None] < component_ids)
        )
        fingerprints = unpack_bytes(tile["marks"])[0].reshape(len(tile), -1)
        has_match = np.zeros(len(tile), bool)
        for start in range(0, len(candidate_pairs), _PAIRS_PER_BATCH):
            pairs = candidate_pairs[start : start + _PAIRS_PER_BATCH]
            pairs = pairs[~has_match[pairs].all(axis=1)]
            has_match[
                pairs[
                    (fingerprints[pairs[:, 0]] == fingerprints[pairs[:, 1]]).sum(axis=1)
                    >= needed
                ]
            ] = True
        if has_match.any():
            yield tile.drop_columns(["tokens", "marks"]).filter(has_match)


def _verify_candidates(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Verify candidates by exact Jaccard similarity and yield spanning links for each tile."""
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    for tile in _tiles(batches):
        sets = shingle_sets(tile["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        intersection = pairwise_intersection_sizes(np.concatenate(sets), sizes)
        union = np.maximum(sizes[:, None] + sizes - intersection, 1)
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        component_ids = numbers(tile["component"])
        left, right = np.nonzero(is_similar & (component_ids[:, None] < component_ids))
        yield to_star_links(component_ids[left], component_ids[right])


def _find_tile_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition(*tile_keys).sortWithinPartitions(*tile_keys)

    tile_keys = ["family", "row", "column"]
    id_fields = dict.fromkeys([*tile_keys, "doc_id", "component"], "long")
    filter_fn = partial(_retain_matching, needed=similarity.needed)
    tile_sketches = partition_by_tile(tiles.select(*id_fields, "tokens", "marks"))
    candidates = stored(tile_sketches.mapInArrow(filter_fn, to_ddl(id_fields)))
    candidate_texts = candidates.join(
        bloom_prefilter(texts, candidates, ["doc_id"]), "doc_id"
    )
    return stored(
        partition_by_tile(candidate_texts).mapInArrow(
            partial(_verify_candidates, similarity=similarity), LINK_SCHEMA
        )
    )


def _block(n_blocks: Column, salt: Column) -> Column:
    return pmod(xxhash64("family", "doc_id", salt), n_blocks)


def _random_tiles(members: DataFrame) -> DataFrame:
    """Assign a small family to one tile, and hash-partition a large one twice, independently."""
    salt = explode(sequence(lit(1), least("blocks", lit(2))))
    return members.withColumn("row", salt).withColumns(
        {"column": _block(col("blocks"), col("row")), "component": col("doc_id")}
    )


def _remaining_tiles(
    members: DataFrame, roots: DataFrame, block_docs: int
) -> DataFrame:
    """Build a tile for each pair of a family's blocks, except within its largest component."""
    joined = members.join(roots, col("doc_id") == col("node"), "left")
    members = stored(
        joined.select(*members.columns, coalesce("root", "doc_id").alias("component"))
    )
    components = members.groupBy("family", "component").agg(
        F.sum("places").alias("places")
    )
    families = components.groupBy("family").agg(
        F.max(struct("places", "component")).component.alias("largest"),
        ceil(F.max("places") / block_docs).alias("settled"),
        ceil((F.sum("places") - F.max("places")) / block_docs).alias("open"),
    )
    # Blocks outside the largest component ("open") are numbered first and paired with every block.
    # Blocks inside it ("settled") are paired only with open blocks.
    is_outside_largest = col("component") != col("largest")
    salt = lit(0)
    block_id = when(is_outside_largest, _block(col("open"), salt))
    block_id = block_id.otherwise(col("open") + _block(col("settled"), salt))
    n_paired_blocks = col("open") + when(is_outside_largest, col("settled")).otherwise(
        0
    )
    return (
        members.join(stored(families.filter("open > 0")), "family")
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"row": least(block_id, "other"), "column": greatest(block_id, "other")}
        )
    )


def duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that id is its own). Only ASCII letters are lowercased. A text
    shorter than a shingle becomes one shingle. Null, empty and blank texts have no shingles and
    match nothing, not even each other. The threshold is inclusive. Duplicate rows each get the
    result for their id, and rows with a null id are dropped.
    """
    texts = select_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, signature array<long>, marks binary"
    sketches = stored(
        spread(texts).mapInArrow(partial(_sketch, similarity=similarity), schema)
    )
    non_empty = sketches.filter("n_shingles > 0")
    exact_links = stored(_equal_set_links(non_empty))

    duplicate_ids = exact_links.select(col("node").alias("doc_id"))
    members = stored(_family_members(non_empty, duplicate_ids, similarity.needed))
    family_sizes = members.groupBy("family").agg(
        count("*").alias("docs"),
        ceil(F.sum("places") / similarity.block_docs).alias("blocks"),
    )
    families = stored(family_sizes.filter("docs > 1"))
    links = _find_tile_links(
        _random_tiles(members.join(families, "family")), texts, similarity
    )
    roots = find_roots(exact_links.union(links))

    large_families = families.filter("blocks > 1")
    if large_families.count():
        large_family_members = members.join(large_families, "family", "left_semi")
        tiles = _remaining_tiles(large_family_members, roots, similarity.block_docs)
        roots = find_roots(roots.union(_find_tile_links(tiles, texts, similarity)))

    component_id = coalesce("root", "doc_id").alias("component_id")
    return sketches.join(roots, col("doc_id") == col("node"), "left").select(
        "doc_id", "n_shingles", component_id, col("root").isNull().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the smallest id in each near-duplicate cluster, preserving its columns."""
    duplicates = duplicate_classes(docs, similarity).filter("NOT kept")
    return exclude_docs(docs, duplicates).dropDuplicates(["doc_id"])
