"""Row-level lineage and reconciliation from the topic to the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, struct, when

from tillflow.functions import measures
from tillflow.functions.clock import second_of_day
from tillflow.functions.dates import as_date, parse_date
from tillflow.operators.dedup import first_per_key
from tillflow.operators.joins import lookup_join
from tillflow.plans import silver
from tillflow.schemas import LINE_FIELDS, LINE_KEY, ORDER_ITEMS
from tillflow.sources.messages import decode
from tillflow.workspace import materialize


def _deduplicated_line_outcome() -> Column:
    """Classify the outcome of a raw line retained by deduplication."""
    return (
        when(parse_date("order_date").isNull(), "bad_date")
        .when(second_of_day("order_time").isNull(), "bad_time")
        .when(col("pizza_name_id").isNull(), "no_product")
        .otherwise("in_fact")
    )


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Aggregate row counts and revenue by ingest date and outcome (``in_fact`` or a drop reason).

    Signed counts avoid joining every duplicate to its retained row: each row with an order id is
    first counted as a duplicate, then each retained row adds -1 to ``duplicate`` and +1 to its
    actual outcome.
    """
    # The omitted fields only break ties between rows that are equivalent for this audit.
    lines = bronze.select("ingest_time", *ORDER_ITEMS)
    ingest_date = as_date("ingest_time").alias("ingest_date")
    amount = silver.cast_numeric_fields("total_price")["total_price"].alias("amount")

    outcome = when(col("order_id").isNull(), "no_order_id").otherwise("duplicate")
    baseline = lines.select(
        ingest_date, amount, outcome.alias("outcome"), lit(1).alias("sign")
    )
    adjustments = (
        first_per_key(silver.filter_with_order_id(lines), LINE_KEY, lines.columns)
        .select(ingest_date, amount, _deduplicated_line_outcome().alias("fate"))
        .selectExpr("ingest_date", "amount", "stack(2, 'duplicate', -1, fate, 1)")
    )
    signed_amount = expr("IF(sign > 0, amount, -amount)")
    return (
        baseline.union(adjustments)
        .groupBy("ingest_date", "outcome")
        .agg(F.sum("sign").alias("row_count"), measures.revenue(signed_amount))
        .filter("row_count > 0")
    )


def _rows_with_duplicate_keys(lines: DataFrame) -> DataFrame:
    """Return rows with a duplicate line key. For unique rows, only the keys are shuffled."""
    counts = silver.filter_with_order_id(lines).groupBy(*LINE_KEY).count()
    duplicate_keys = materialize(
        counts.filter("count > 1").select(struct(*LINE_KEY).alias("line"))
    )
    keyed = lines.withColumn("line", struct(*LINE_KEY))
    return lookup_join(keyed, duplicate_keys, "line", "left_semi").drop("line")


def _has_multiple_values(name: str) -> Column:
    """Build an aggregate that checks for multiple distinct values, counting null as a value."""
    return expr(f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))")


def duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Report duplicate line keys and the fields that differ between their rows."""
    versions = (
        _rows_with_duplicate_keys(bronze)
        .groupBy(*LINE_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("ingest_time").alias("first_ingest"),
            F.max("ingest_time").alias("last_ingest"),
        )
    )
    diff_fields = (
        when(_has_multiple_values(name), name)
        for name in LINE_FIELDS
        if name not in LINE_KEY
    )
    return versions.groupBy(*LINE_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        concat_ws(",", *diff_fields).alias("differing_fields"),
        F.min("first_ingest").alias("first_ingest"),
        F.max("last_ingest").alias("last_ingest"),
    )


def message_outcomes(messages: DataFrame) -> DataFrame:
    """Return each message's outcome and, for duplicates, the position of the retained message.

    Payloads are parsed once. Only lines with duplicate keys are ranked and joined.
    """
    position_cols = ["msg_partition", "msg_offset"]
    decoded = materialize(decode(messages, keep=[*position_cols, "msg_time"]))
    duplicates = _rows_with_duplicate_keys(decoded)
    retained = first_per_key(
        duplicates, LINE_KEY, ["msg_time", *LINE_FIELDS, *position_cols]
    )
    lookup = retained.select(
        struct(*LINE_KEY).alias("line"), struct(*position_cols).alias("kept")
    )

    is_duplicate = col("kept") != struct(*position_cols)
    outcome = (
        when(~col("is_object"), "malformed")
        .when(col("order_id").isNull(), "no_order_id")
        .when(is_duplicate, "duplicate")
        .otherwise(_deduplicated_line_outcome())
    )
    keyed = decoded.withColumn("line", struct(*LINE_KEY))
    return lookup_join(keyed, materialize(lookup), "line", "left").select(
        *position_cols,
        outcome.alias("fate"),
        when(is_duplicate, col("kept.msg_partition")).alias("kept_partition"),
        when(is_duplicate, col("kept.msg_offset")).alias("kept_offset"),
    )
