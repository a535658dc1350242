"""Silver layer: deduplicated, typed order lines and the product catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillflow.functions.dates import format_iso_date, parse_any_date
from tillflow.functions.numbers import parse_number
from tillflow.functions.products import SIZE_SUFFIXES, base_code
from tillflow.operators.dedup import first_per_key
from tillflow.schemas import (
    CATALOG,
    CLEANED,
    LINE_FIELDS,
    LINE_KEY,
    NUMBER_TYPES,
    ORDER_ITEMS,
    PRODUCT_ATTRIBUTES,
    RAW_KEY,
    TIMESTAMPS,
)

# Sort order for deduplication: the first row per line key is kept.
COPY_ORDER = ("ingest_time", *LINE_FIELDS)

# Equivalent sort order for cleaned lines, whose raw keys are unique.
CLEANED_ORDER = ("ingest_time", *RAW_KEY)

USUAL_DATE_FORMS = ("day_first",)


def filter_with_order_id(bronze: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``order_id``."""
    return bronze.filter(col("order_id").isNotNull())


def deduplicate_lines(bronze: DataFrame) -> DataFrame:
    """Keep the earliest raw row per line key, dropping rows without an ``order_id``."""
    return first_per_key(filter_with_order_id(bronze), LINE_KEY, COPY_ORDER)


def cast_numeric_fields(*names: str) -> dict[str, Column]:
    """Build expressions that parse the given numeric fields from strings, by default all."""
    return {
        name: parse_number(name, NUMBER_TYPES[name]) for name in names or NUMBER_TYPES
    }


def clean(bronze: DataFrame, date_forms: Sequence[str] = USUAL_DATE_FORMS) -> DataFrame:
    """Drop lines without an order id, deduplicate, cast numeric fields and normalise the date.

    Deduplication runs before casting, so the ids ``1`` and ``01`` stay distinct and invalid ids do
    not collapse into one null key. The raw key is retained so later runs can match on it.
    """
    conversions = {
        "raw_pizza_id": col("pizza_id"),
        "raw_order_id": col("order_id"),
        "order_date": format_iso_date(parse_any_date("order_date", date_forms)),
        **cast_numeric_fields(),
    }
    return deduplicate_lines(bronze).withColumns(conversions).select(*CLEANED, *RAW_KEY)


def order_items(cleaned: DataFrame) -> DataFrame:
    """Select the ids, product, date, time and amounts of each cleaned line."""
    return cleaned.select(*ORDER_ITEMS)


def timestamps(cleaned: DataFrame) -> DataFrame:
    """Select the date and time of each cleaned line."""
    return cleaned.select(*TIMESTAMPS)


def catalog(
    lines: DataFrame,
    seen_order: Sequence[str] = CLEANED_ORDER,
    size_suffixes: Sequence[str] = SIZE_SUFFIXES,
) -> DataFrame:
    """Build the product catalog from each product's first line by ``seen_order``.

    ``pizza_base_id`` is the product code without its size suffix.
    """
    products = lines.select("pizza_name_id", *seen_order, *PRODUCT_ATTRIBUTES)
    deduped = first_per_key(
        products.dropna(subset="pizza_name_id"), ["pizza_name_id"], seen_order
    )
    base_id = base_code("pizza_name_id", size_suffixes)
    return deduped.withColumn("pizza_base_id", base_id).select(*CATALOG)
