"""Sessionize each order's messages into kitchen tickets using an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lit, when

from tillflow.functions.clock import floor_time
from tillflow.operators.joins import null_safe_lookup_join
from tillflow.plans.silver import filter_with_order_id
from tillflow.schemas import LINE_KEY
from tillflow.sources import Source
from tillflow.sources.lake import AppendTable, Lake, SnapshotTable
from tillflow.sources.messages import decode
from tillflow.streaming.runner import finish, start_batches
from tillflow.workspace import materialize

TICKET_SCHEMA = {
    "order_id": "string",
    "opened_at": "timestamp_ntz",
    "last_message_at": "timestamp_ntz",
    "message_count": "bigint",
    "line_count": "bigint",
}

# Messages aggregated per order line and time slot. Each slot is as long as the session gap.
_PARTIAL_TICKET_SCHEMA = {
    "order_id": "string",
    "pizza_id": "string",
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
    "messages": "bigint",
}


def _time_range_aggs() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]


def _sessionize_slots(partials_df: DataFrame, session_gap: timedelta) -> DataFrame:
    """Return the ticket's start time, last message time and open status for each order and slot.

    A gap within a slot is too short to close a ticket, so the window functions sort only one row
    per order and slot, regardless of the order's message count.
    """
    order_window = Window.partitionBy("order_id").orderBy("slot")
    ticket_window = Window.partitionBy("order_id", "opened_at")
    is_same_session = col("first_at") <= lag("last_at").over(order_window) + lit(
        session_gap
    )
    watermark = partials_df.agg(F.max("last_at") - lit(session_gap)).scalar()
    return (
        partials_df.groupBy("order_id", "slot")
        .agg(*_time_range_aggs())
        .withColumn("opens_at", when(is_same_session, None).otherwise(col("first_at")))
        .withColumn("opened_at", F.max("opens_at").over(order_window))
        .withColumn("last_message_at", F.max("last_at").over(ticket_window))
        .withColumn("is_open", col("last_message_at") >= watermark)
        .select("order_id", "slot", "opened_at", "last_message_at", "is_open")
    )


class KitchenTickets:
    """Builds tickets from a topic that is read in ``msg_time`` order.

    A ticket closes once the topic's event time advances more than ``session_gap`` past the ticket's
    last message. Only the lines of open tickets are kept as state between runs.
    """

    def __init__(self, lake: Lake, session_gap: timedelta = timedelta(minutes=5)):
        self.table = AppendTable(
            lake, "live", "tickets", {**TICKET_SCHEMA, "is_open": "boolean"}
        )
        self.open_lines = SnapshotTable(
            lake, "state", "open_ticket_lines", _PARTIAL_TICKET_SCHEMA
        )
        self._quiet = session_gap

    def run(self, topic: Source) -> None:
        """Update the tickets with the messages added since the last run."""
        messages = filter_with_order_id(
            decode(topic.stream(), LINE_KEY, keep=["msg_time"])
        )
        partials_df = messages.selectExpr(
            *LINE_KEY, "msg_time AS first_at", "msg_time AS last_at", "1L AS messages"
        )
        finish(start_batches(partials_df, self.table, self._assemble))

    def read(self) -> DataFrame:
        """Return all closed tickets and the latest state of the open tickets."""
        commits = self.table.commits()
        previously_closed = self.table.read_commits(commits[:-1]).filter("NOT is_open")
        return previously_closed.union(self.table.read_commits(commits[-1:]))

    def _assemble(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_state = self.open_lines.read(before=batch_id)
        slot = floor_time("first_at", self._quiet).alias("slot")
        partials_df = materialize(
            batch_df.unionByName(previous_state)
            .groupBy("order_id", slot, "pizza_id")
            .agg(*_time_range_aggs(), F.sum("messages").alias("messages"))
        )
        session_slots = materialize(_sessionize_slots(partials_df, self._quiet))
        sessionized = null_safe_lookup_join(
            partials_df, session_slots, ["order_id", "slot"]
        )
        tickets = sessionized.groupBy(
            "order_id", "opened_at", "last_message_at", "is_open"
        ).agg(
            F.sum("messages").alias("message_count"),
            count_distinct("pizza_id").alias("line_count"),
        )
        self.open_lines.replace(sessionized.filter("is_open"), batch_id)
        self.table.append(tickets, batch_id)
