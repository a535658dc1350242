"""Column functions for product codes, surrogate keys and free-text labels."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    crc32,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    transform,
    trim,
    xxhash64,
)

from tillflow.functions import ColumnOrName, as_column

# Size suffixes appended to a product code after an underscore.
SIZE_SUFFIXES = ("s", "m", "l", "xl", "xxl")

# A function that derives a product's surrogate key from its code.
ProductKey = Callable[[ColumnOrName], Column]


def base_code(code: ColumnOrName, suffixes: Sequence[str] = SIZE_SUFFIXES) -> Column:
    """Strip one trailing size suffix from a product code to get its recipe code."""
    return regexp_replace(code, rf"_(?:{'|'.join(map(re.escape, suffixes))})\z", "")


def surrogate_key(code: ColumnOrName) -> Column:
    """Return the code's unsigned CRC-32. Collisions become likely at about 77,000 products."""
    return crc32(as_column(code).cast("binary"))


def wide_surrogate_key(code: ColumnOrName) -> Column:
    """Return a 64-bit key for large catalogs. Like the 32-bit key, it depends only on the code."""
    return xxhash64(code)


def folded(label: ColumnOrName) -> Column:
    """Lowercase a label and trim its leading and trailing spaces."""
    return lower(trim(label))


def normalize_label_or_null(label: ColumnOrName) -> Column:
    """Lowercase and trim a label, returning null if it is blank."""
    return nullif(folded(label), lit(""))


def parse_ingredients(ingredients: ColumnOrName) -> Column:
    """Split a comma-separated list into distinct, lowercased, trimmed, non-empty entries."""
    entries = transform(split(ingredients, ","), folded)
    return array_remove(array_distinct(entries), "")
