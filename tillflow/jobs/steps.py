"""Jobs that apply a single transformation to a whole table, showing its input and output.

Use them to inspect a transformation's effect on the data before changing it, or to trace an
unexpected value to the step that produced it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, weekofyear

from tillflow.functions import clock, dates, products
from tillflow.jobs.inputs import read
from tillflow.operators import constraints
from tillflow.plans import bronze, gold, silver
from tillflow.schemas import DIM_DATE, LINE_FIELDS, LINE_KEY
from tillflow.sources import messages
from tillflow.workspace import materialize

_POSITION = ("msg_partition", "msg_offset")


def _select_with_derived(
    df: DataFrame, source_column: str, **derived_columns: Column
) -> DataFrame:
    return df.select(source_column).withColumns(derived_columns)


def _select_with_casts(lines: DataFrame, *fields: str) -> DataFrame:
    casts = {
        f"typed_{name}": column
        for name, column in silver.cast_numeric_fields(*fields).items()
    }
    return lines.select(*fields).withColumns(casts)


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each raw line as a JSON message."""
    encoded = messages.encode(
        read(spark, data_dir, "bronze_lines").select(*LINE_FIELDS)
    )
    return encoded.select(messages.payload_text().alias("message"))


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload, returning null for invalid UTF-8."""
    return read(spark, data_dir, "topic_messages").select(
        messages.payload_text().alias("message")
    )


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's partition, offset, ``is_object`` flag and twelve parsed fields."""
    return messages.decode(read(spark, data_dir, "topic_messages"), keep=_POSITION)


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the twelve fields of each well-formed message into top-level columns."""
    return json_parse(spark, data_dir).filter("is_object").select(*LINE_FIELDS)


def ingest_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert messages to bronze rows, using the broker timestamp as ingest time as in a replay."""
    return bronze.bronze_rows(
        read(spark, data_dir, "topic_messages"), ingest_time="msg_time"
    )


def required_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines with a non-null ``order_id``."""
    return silver.filter_with_order_id(read(spark, data_dir, "bronze_lines"))


def dedup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw lines on the composite line key."""
    return silver.deduplicate_lines(read(spark, data_dir, "bronze_lines"))


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw IDs and quantities with their integer casts."""
    return _select_with_casts(
        read(spark, data_dir, "bronze_lines"), "pizza_id", "order_id", "quantity"
    )


def cast_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw prices with their decimal casts."""
    return _select_with_casts(
        read(spark, data_dir, "bronze_lines"), "unit_price", "total_price"
    )


def date_separator_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the separators in each raw date to dashes."""
    lines = read(spark, data_dir, "bronze_lines")
    return _select_with_derived(
        lines, "order_date", dashed=dates.normalize_date_separators("order_date")
    )


def date_parse_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date with its value parsed in day-first format."""
    lines = read(spark, data_dir, "bronze_lines")
    return _select_with_derived(
        lines, "order_date", parsed=dates.parse_date("order_date")
    )


def date_format_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date with the ISO string stored in silver."""
    lines = read(spark, data_dir, "bronze_lines")
    return _select_with_derived(
        lines, "order_date", iso=dates.format_iso_date(dates.parse_date("order_date"))
    )


def date_timestamp_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each silver ISO date to the midnight timestamp stored in gold, and back to a date."""
    midnight = dates.start_of_day(dates.as_date("iso"))
    iso_dates = date_format_iso(spark, data_dir)
    return _select_with_derived(
        iso_dates, "iso", midnight=midnight, day=dates.as_date(midnight)
    )


def column_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the order-item columns from the typed lines."""
    return silver.order_items(read(spark, data_dir, "order_lines"))


def variant_suffix_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's product code with and without its size suffix."""
    lines = read(spark, data_dir, "order_lines")
    return _select_with_derived(
        lines, "pizza_name_id", pizza_base_id=products.base_code("pizza_name_id")
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's product code with its surrogate key."""
    lines = read(spark, data_dir, "order_lines")
    return _select_with_derived(
        lines, "pizza_name_id", pizza_sk=products.surrogate_key("pizza_name_id")
    )


def dedup_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate product attributes to one catalog row per product."""
    return silver.catalog(
        read(spark, data_dir, "order_lines"), seen_order=["ingest_time"]
    )


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order dates that populate the date dimension."""
    return gold.order_dates(read(spark, data_dir, "order_lines"))


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's date with its date key."""
    lines = read(spark, data_dir, "order_lines")
    return _select_with_derived(
        lines, "order_date", date_id=dates.date_key("order_date")
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's date with its day, month, year and quarter."""
    lines = read(spark, data_dir, "order_lines")
    return _select_with_derived(
        lines, "order_date", **dates.calendar_parts("order_date")
    )


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's date with its ISO week number and dashboard week label."""
    lines = read(spark, data_dir, "order_lines")
    label = dates.period_labels("order_date")["week"]
    return _select_with_derived(
        lines, "order_date", week_of_year=weekofyear("order_date"), week_label=label
    )


def iso_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's date with its ISO weekday number."""
    lines = read(spark, data_dir, "order_lines")
    return _select_with_derived(
        lines, "order_date", weekday_num=dates.weekday_number("order_date")
    )


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's date with its weekday name."""
    lines = read(spark, data_dir, "order_lines")
    return _select_with_derived(
        lines, "order_date", weekday_name=dates.weekday_name("order_date")
    )


def time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's time with its parsed timestamp."""
    lines = read(spark, data_dir, "order_lines")
    return _select_with_derived(
        lines,
        "order_time",
        parsed=clock.timestamp_from_second_of_day(clock.second_of_day("order_time")),
    )


def time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's time with its minute-grain time key."""
    lines = read(spark, data_dir, "order_lines")
    return _select_with_derived(
        lines, "order_time", time_id=clock.time_key("order_time")
    )


def clock_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's time with its hour and minute."""
    times = time_parse(spark, data_dir)
    return times.selectExpr(
        "order_time", "hour(parsed) AS hour", "minute(parsed) AS minute"
    )


def daypart_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's hour with its meal slot. A null hour falls into the default slot."""
    return _select_with_derived(
        clock_parts(spark, data_dir), "hour", timeslot=clock.meal_slot("hour")
    )


def range_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's hour with an in-range flag for each named meal slot."""
    hour = col("hour")
    predicates = {
        name.lower(): hour.between(first_hour, last_hour)
        for name, first_hour, last_hour in clock.MEAL_SLOTS
    }
    return _select_with_derived(clock_parts(spark, data_dir), "hour", **predicates)


def dedup_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order times to one per minute of the day."""
    return dim_time(spark, data_dir).select("time_id", "order_time")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension in a single batch."""
    return gold.date_dimension(read(spark, data_dir, "order_lines"))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute-grain time dimension in a single batch."""
    return gold.time_dimension(read(spark, data_dir, "order_lines"))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension in a single batch."""
    return gold.first_seen_products(read(spark, data_dir, "order_lines"))


def join_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ``date_id`` in the date dimension, dropping unmatched lines."""
    lines = read(spark, data_dir, "order_lines")
    return gold.with_date_key(lines, gold.date_dimension(lines)).select(
        *LINE_KEY, "date_id"
    )


def join_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ``time_id`` in the time dimension, dropping unmatched lines."""
    lines = read(spark, data_dir, "order_lines")
    return gold.with_time_key(lines, gold.time_dimension(lines)).select(
        *LINE_KEY, "time_id"
    )


def join_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ``pizza_sk`` in the product dimension, dropping unmatched lines."""
    lines = read(spark, data_dir, "order_lines")
    dimension = materialize(gold.first_seen_products(lines))
    return gold.with_product_key(lines, dimension).select(*LINE_KEY, "pizza_sk")


def fact_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table in a single batch by joining the lines to all three dimensions."""
    return gold.build_star(read(spark, data_dir, "order_lines")).fact_order_item


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys in a product dimension built from the current lines."""
    return constraints.primary_key_violations(dim_product(spark, data_dir), "pizza_sk")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time keys in the current facts that are missing from the stored time dimension."""
    facts = gold.fact(read(spark, data_dir, "order_lines"))
    stored_dim_time = read(spark, data_dir, "stored_dim_time")
    orphans = constraints.orphan_keys(
        facts, {"time_id": stored_dim_time}, count("*").alias("fact_rows")
    )
    return orphans.drop("key_column")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the stored date dimension to the warehouse's column order and types."""
    return constraints.enforce_schema(
        read(spark, data_dir, "stored_dim_date"), DIM_DATE
    ).accepted
