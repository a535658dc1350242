"""Schemas for the order-line message and the tables in each layer."""

from collections.abc import Mapping

# Column name to Spark SQL type, in column order.
Columns = Mapping[str, str]

# The fields of an order line, in the order of the CSV header and the bronze table.
LINE_FIELDS = (
    "pizza_id",
    "order_id",
    "pizza_name_id",
    "quantity",
    "order_date",
    "order_time",
    "unit_price",
    "total_price",
    "pizza_size",
    "pizza_category",
    "pizza_ingredients",
    "pizza_name",
)

# Fields required in every message.
REQUIRED_FIELDS = ("pizza_id", "order_id", "pizza_name_id", "order_date", "order_time")

# pizza_id is the line number within a day; pizza_name_id identifies the product.
LINE_KEY = ("order_id", "pizza_id")

# Types that the numeric fields are cast to during cleaning.
NUMBER_TYPES: Columns = {
    "pizza_id": "bigint",
    "order_id": "bigint",
    "quantity": "int",
    "unit_price": "decimal(8,2)",
    "total_price": "decimal(10,2)",
}

# Type for aggregated monetary amounts.
MONEY_TYPE = "decimal(20,2)"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def select_columns(columns: Columns, *names: str) -> Columns:
    """Return the named columns and their types, in the order given."""
    return {name: columns[name] for name in names}


RAW_LINE: Columns = dict.fromkeys(LINE_FIELDS, "string")

BRONZE: Columns = {**RAW_LINE, "ingest_time": "timestamp_ntz"}

CLEANED: Columns = {**BRONZE, **NUMBER_TYPES}

# The line key as received. Deduplication uses these raw strings, not the typed IDs.
RAW_KEY: Columns = {"raw_pizza_id": "string", "raw_order_id": "string"}

ORDER_ITEMS = select_columns(CLEANED, *LINE_FIELDS[:8])

TIMESTAMPS = select_columns(CLEANED, "pizza_id", "order_date", "order_time")

PRODUCT_ATTRIBUTES = select_columns(
    CLEANED, "pizza_size", "unit_price", "pizza_ingredients", "pizza_name"
)

CATALOG: Columns = {
    "pizza_name_id": "string",
    "pizza_base_id": "string",
    **PRODUCT_ATTRIBUTES,
}

DIM_DATE: Columns = {
    "date_id": "int",
    "order_date": "timestamp_ntz",
    "day": "int",
    "month": "int",
    "year": "int",
    "quarter": "int",
    "week_of_year": "int",
    "weekday_num": "int",
    "weekday_name": "string",
}

DIM_TIME: Columns = {
    "time_id": "int",
    "order_time": "timestamp_ntz",
    "hour": "int",
    "minute": "int",
    "timeslot": "string",
}

DIM_PIZZA: Columns = {**CATALOG, "pizza_sk": "bigint"}

FACT: Columns = {
    "order_date": "timestamp_ntz",
    "date_id": "int",
    "time_id": "int",
    "pizza_sk": "bigint",
    **select_columns(CLEANED, "quantity", "unit_price", "total_price"),
}
