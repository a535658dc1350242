"""Live hourly revenue by order time, with late-arriving order lines tracked separately."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillflow.functions import clock, measures
from tillflow.schemas import CLEANED, LINE_KEY, MONEY_TYPE, select_columns
from tillflow.sources import Source
from tillflow.sources.lake import AppendTable, Lake, SnapshotTable
from tillflow.streaming.runner import finish, start_append, start_batches

_SUM_COLUMNS = {
    "line_count": "bigint",
    "revenue": MONEY_TYPE,
    "late_lines": "bigint",
    "late_revenue": MONEY_TYPE,
}

_HOURLY_SCHEMA = {"window_start": "timestamp_ntz", **_SUM_COLUMNS}

_LATE_LINE_SCHEMA = {
    **select_columns(
        CLEANED, *LINE_KEY, "pizza_name_id", "quantity", "total_price", "ingest_time"
    ),
    "ordered_at": "timestamp_ntz",
}


class HourlyRevenue:
    """Maintains a table of hourly totals and a side table of late-arriving order lines.

    A line is late if it is ingested more than ``allowed_lateness`` after its hourly window ends.
    This is evaluated per line; with a watermark, one future-dated line would make all others late.
    """

    def __init__(self, lake: Lake, allowed_lateness: timedelta = timedelta(hours=2)):
        self.table = SnapshotTable(lake, "live", "hourly_revenue", _HOURLY_SCHEMA)
        self.late_lines = AppendTable(lake, "live", "late_lines", _LATE_LINE_SCHEMA)
        self._grace = allowed_lateness

    def run(self, lines: Source) -> None:
        """Update both tables with the order lines added since the last run."""
        time_columns = {
            "ordered_at": clock.timestamp_from_second_of_day(
                clock.second_of_day("order_time"), "order_date"
            ),
            "window_start": clock.timestamp_from_second_of_day(
                clock.hour_of_day("order_time") * 3600, "order_date"
            ),
        }
        has_event_time = col("order_date").isNotNull() & clock.is_valid_time(
            "order_time"
        )
        deadline = col("window_start") + lit(timedelta(hours=1) + self._grace)
        windowed = (
            lines.stream()
            .filter(has_event_time)
            .withColumns(time_columns)
            .withColumn("late", col("ingest_time") > deadline)
        )
        increments = windowed.selectExpr(
            "window_start",
            "bigint(NOT late) AS line_count",
            "IF(late, 0, total_price) AS revenue",
            "bigint(late) AS late_lines",
            "IF(late, total_price, 0) AS late_revenue",
        )
        finish(
            start_batches(increments, self.table, self._add),
            start_append(windowed.filter("late"), self.late_lines),
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        by_hour = batch_df.unionByName(self.table.read(before=batch_id)).groupBy(
            "window_start"
        )
        self.table.replace(
            by_hour.agg(*(measures.total(name).alias(name) for name in _SUM_COLUMNS)),
            batch_id,
        )
