"""Range predicates that enable data skipping in table scans."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, shiftright

MAX_RANGES = 64

# The block size is increased if the values occupy more blocks than this.
MAX_BLOCKS = 100_000


def covering_range_filter(df: DataFrame, column: str, block_bits: int = 0) -> Column:
    """Build a predicate covering every value of an integer column, including null.

    It is a short list of ranges that file formats can check against their statistics, and may match
    some extra values. Ranges split at the widest gaps, so a few outliers each get their own range
    instead of widening another.
    """
    block = shiftright(col(column).cast("bigint"), block_bits)
    block_ids = [row[0] for row in df.select(block).distinct().take(MAX_BLOCKS + 1)]
    if len(block_ids) > MAX_BLOCKS:
        return covering_range_filter(df, column, block_bits + 8)

    predicates = [f"`{column}` IS NULL"] if None in block_ids else []
    if blocks := sorted(set(block_ids) - {None}):
        gaps = sorted(range(1, len(blocks)), key=lambda i: blocks[i - 1] - blocks[i])
        splits = sorted(
            i for i in gaps[: MAX_RANGES - 1] if blocks[i] > blocks[i - 1] + 1
        )
        for start, stop in pairwise([0, *splits, len(blocks)]):
            low = blocks[start] << block_bits
            high = ((blocks[stop - 1] + 1) << block_bits) - 1
            predicates.append(f"`{column}` >= {low} AND `{column}` <= {high}")
    return expr(" OR ".join(predicates) or "false")
