"""Deduplicate producer retries using state that does not grow with the topic's history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillflow.operators.dedup import first_per_key
from tillflow.plans.silver import filter_with_order_id
from tillflow.schemas import LINE_KEY, RAW_LINE, select_columns
from tillflow.sources import Source
from tillflow.sources.lake import AppendTable, Lake, SnapshotTable
from tillflow.sources.messages import decode
from tillflow.streaming.runner import append_new_keys, finish, start_batches

_SEEN_KEY_SCHEMA = {**select_columns(RAW_LINE, *LINE_KEY), "msg_time": "timestamp_ntz"}


class RetryDeduplicator:
    """Emits the first message for each order line and drops duplicates for at least ``retention``.

    A key is evicted from state once a message more than ``retention`` newer has been emitted.
    Unlike a watermark, this never drops a message just for being late.
    """

    def __init__(self, lake: Lake, retention: timedelta = timedelta(minutes=60)):
        message_schema = {**_SEEN_KEY_SCHEMA, "payload": "binary"}
        self.passed = AppendTable(lake, "live", "first_messages", message_schema)
        self.remembered = SnapshotTable(
            lake, "state", "recent_line_keys", _SEEN_KEY_SCHEMA
        )
        self._memory = retention

    def run(self, topic: Source) -> None:
        """Deduplicate the messages added since the last run."""
        keyed = filter_with_order_id(
            decode(topic.stream(), LINE_KEY, keep=["msg_time", "payload"])
        )
        finish(
            start_batches(keyed.select(*self.passed.columns), self.passed, self._filter)
        )

    def _filter(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_keys = self.remembered.read(before=batch_id)
        deduplicated = first_per_key(batch_df, LINE_KEY, ["msg_time"])
        append_new_keys(self.passed, deduplicated, LINE_KEY, batch_id, seen_keys)

        all_keys = seen_keys.unionByName(
            self.passed.read_commits([batch_id]).select(*_SEEN_KEY_SCHEMA)
        )
        cutoff = all_keys.agg(F.max("msg_time") - lit(self._memory)).scalar()
        self.remembered.replace(all_keys.filter(col("msg_time") >= cutoff), batch_id)
