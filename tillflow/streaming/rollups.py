"""Streaming aggregates that remain exact with late and out-of-order data."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, desc, explode, lit, when

from tillflow.functions import clock, measures
from tillflow.functions.dates import as_date, is_in_dates, week_start
from tillflow.operators.ranking import top_k_per_group
from tillflow.reports.totals import (
    bitmap_total_aggs,
    bitmap_merge_aggs,
    aggregate_order_bitmaps,
)
from tillflow.schemas import MONEY_TYPE, Columns
from tillflow.sources import Source
from tillflow.sources.lake import AppendTable, Lake, SnapshotTable
from tillflow.sources.messages import decode
from tillflow.streaming.runner import finish, start_batches


class RestatedRollup(ABC):
    """Base class for rollups of non-additive measures by calendar period.

    Each micro-batch is stored as partial aggregates. The affected periods are then recomputed
    from all of their partial aggregates, and the other periods are left unchanged.
    """

    def __init__(
        self, lake: Lake, name: str, period: str, partial: Columns, result: Columns
    ):
        self.table = SnapshotTable(lake, "live", name, {period: "date", **result})
        self._partials = AppendTable(lake, "state", name, {period: "date", **partial})
        self._period = period

    @abstractmethod
    def select(self, stream: DataFrame) -> DataFrame:
        """Select the source rows and columns that the rollup needs."""

    @abstractmethod
    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for a micro-batch."""

    @abstractmethod
    def restate(self, partials_df: DataFrame) -> DataFrame:
        """Recompute each period's result from all of its partial aggregates."""

    def run(self, source: Source) -> None:
        """Process the source rows added since the last run."""
        finish(start_batches(self.select(source.stream()), self.table, self._update))

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sort files by period so that later batches can skip unaffected periods.
        self._partials.append(
            self.reduce(batch_df).sortWithinPartitions(self._period), batch_id
        )
        # Periods are dates, so there are few enough to collect to the driver.
        periods = (
            self._partials.read_commits([batch_id])
            .select(self._period)
            .distinct()
            .collect()
        )
        is_affected = is_in_dates(self._period, [period for (period,) in periods])
        updated = self.restate(self._partials.read().filter(is_affected))
        unchanged = self.table.read(before=batch_id).filter(~is_affected)
        self.table.replace(
            self.table.shaped(updated).union(unchanged).hint("rebalance"), batch_id
        )


class DailyChannelKpis(RestatedRollup):
    """Orders, units and revenue per day and channel. Order counts are distinct across runs."""

    def __init__(self, lake: Lake):
        metric_columns = {
            "line_count": "bigint",
            "units": "bigint",
            "revenue": MONEY_TYPE,
            "last_ingest": "timestamp_ntz",
        }
        super().__init__(
            lake,
            "daily_channel_kpis",
            period="order_date",
            partial={
                "channel": "string",
                "order_block": "bigint",
                "order_bits": "bigint",
                **metric_columns,
            },
            result={"channel": "string", "order_count": "bigint", **metric_columns},
        )

    def select(self, stream: DataFrame) -> DataFrame:
        columns = (
            "order_date",
            "channel",
            "order_id",
            "quantity",
            "total_price",
            "ingest_time",
        )
        return stream.filter("order_date IS NOT NULL").select(*columns)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return aggregate_order_bitmaps(
            batch_df, "order_date", "channel", last_ingest=F.max("ingest_time")
        )

    def restate(self, partials_df: DataFrame) -> DataFrame:
        last_ingest = F.max("last_ingest").alias("last_ingest")
        return (
            partials_df.groupBy("order_date", "channel", "order_block")
            .agg(*bitmap_merge_aggs(), last_ingest)
            .groupBy("order_date", "channel")
            .agg(*bitmap_total_aggs(), last_ingest)
        )


class WeeklyBestSellers(RestatedRollup):
    """The ``top_k`` products by units sold in each week.

    Totals are kept for all products, since a refund can move any of them up the ranking.
    """

    def __init__(self, lake: Lake, top_k: int = 5):
        sales_columns = {"pizza_name_id": "string", "units": "bigint"}
        super().__init__(
            lake,
            "weekly_best_sellers",
            period="week_start",
            partial=sales_columns,
            result={"place": "int", **sales_columns},
        )
        self._places = top_k

    def select(self, stream: DataFrame) -> DataFrame:
        sales = stream.filter("order_date IS NOT NULL AND pizza_name_id IS NOT NULL")
        week = week_start("order_date").alias("week_start")
        return sales.select(week, "pizza_name_id", col("quantity").alias("units"))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("week_start", "pizza_name_id").agg(
            measures.units("units")
        )

    def restate(self, partials_df: DataFrame) -> DataFrame:
        order_by = [desc("units"), "pizza_name_id"]
        return top_k_per_group(
            self.reduce(partials_df), self._places, ["week_start"], order_by
        )


class SlidingOrderRate(RestatedRollup):
    """Counts of messages, distinct orders and unusable messages per sliding ``msg_time`` window.

    Windows start at every clock-aligned ``slide`` interval and span ``num_slides`` intervals.
    """

    def __init__(
        self, lake: Lake, slide: timedelta = timedelta(minutes=10), num_slides: int = 3
    ):
        if timedelta(days=1) % slide:
            raise ValueError("the slide must divide a day")
        count_columns = dict.fromkeys(
            ["message_count", "order_count", "unusable_count"], "bigint"
        )
        super().__init__(
            lake,
            "sliding_order_rate",
            period="window_date",
            partial={
                "window_start": "timestamp_ntz",
                "order_id": "string",
                "count": "bigint",
            },
            result={"window_start": "timestamp_ntz", **count_columns},
        )
        self._slide = slide
        self._slides = num_slides

    def select(self, stream: DataFrame) -> DataFrame:
        slot = clock.floor_time("msg_time", self._slide).alias("slot")
        return decode(stream, ["order_id"], keep=["msg_time"]).select(slot, "order_id")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        window_starts = (
            col("slot") - lit(self._slide * i) for i in range(self._slides)
        )
        return (
            batch_df.groupBy("slot", "order_id")
            .count()
            .withColumn("window_start", explode(array(*window_starts)))
            .withColumn("window_date", as_date("window_start"))
        )

    def restate(self, partials_df: DataFrame) -> DataFrame:
        unusable_count = when(col("order_id").isNull(), col("count"))
        return partials_df.groupBy("window_date", "window_start").agg(
            F.sum("count").alias("message_count"),
            count_distinct("order_id").alias("order_count"),
            measures.total(unusable_count).alias("unusable_count"),
        )
