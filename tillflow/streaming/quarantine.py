"""Message schema validation: each message is accepted or quarantined exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, nullif, when

from tillflow.schemas import RAW_LINE, REQUIRED_FIELDS
from tillflow.sources import Source
from tillflow.sources.lake import AppendTable, Lake
from tillflow.sources.messages import decode
from tillflow.streaming.runner import finish, start_batches
from tillflow.workspace import cached

_ENVELOPE_COLUMNS = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "msg_time": "timestamp_ntz",
}
_REJECTION_COLUMNS = {
    "payload": "binary",
    "reason": "string",
    "missing_fields": "string",
}


def validate_messages(
    messages: DataFrame, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Decode the messages and add a rejection ``reason``, which is null for valid messages.

    Only rejected messages keep their ``payload``.
    """
    null_field_names = (when(col(name).isNull(), name) for name in required_fields)
    missing_fields = when(
        col("is_object"), nullif(concat_ws(",", *null_field_names), lit(""))
    )
    reason = (
        when(expr("payload IS NULL OR length(payload) = 0"), "empty")
        .when(~col("is_object"), "malformed")
        .when(col("missing_fields").isNotNull(), "missing_required")
    )
    return (
        decode(messages, keep=[*_ENVELOPE_COLUMNS, "payload"])
        .withColumn("missing_fields", missing_fields)
        .withColumn("reason", reason)
        .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
    )


class MessageValidator:
    """Splits a topic into a table of accepted lines and a quarantine table of invalid payloads."""

    def __init__(self, lake: Lake):
        self.accepted = AppendTable(
            lake, "bronze", "accepted_messages", {**_ENVELOPE_COLUMNS, **RAW_LINE}
        )
        self.quarantine = AppendTable(
            lake, "rejected", "messages", {**_ENVELOPE_COLUMNS, **_REJECTION_COLUMNS}
        )

    def run(self, topic: Source) -> None:
        """Route the messages added since the last run to the accepted or quarantine table."""
        finish(
            start_batches(validate_messages(topic.stream()), self.accepted, self._route)
        )

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.quarantine.append(batch_df.filter("reason IS NOT NULL"), batch_id)
            self.accepted.append(batch_df.filter("reason IS NULL"), batch_id)
