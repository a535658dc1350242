"""Topic audits: producer schema drift and missing offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillflow.operators.gaps import sequence_gaps
from tillflow.schemas import LINE_FIELDS
from tillflow.sources.messages import member_types


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report each JSON field and type, when it was seen and whether it is in the bronze schema."""
    return (
        member_types(messages, keep=["msg_time"])
        .groupBy("member_name", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("in_schema", col("member_name").isin(*LINE_FIELDS))
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the timestamps of the adjacent messages."""
    return sequence_gaps(
        messages, "msg_partition", "msg_offset", carry="msg_time"
    ).selectExpr(
        "msg_partition",
        "before.msg_offset + 1 AS first_missing",
        "after.msg_offset - 1 AS last_missing",
        "after.msg_offset - before.msg_offset - 1 AS missing_count",
        "before.msg_time AS time_before",
        "after.msg_time AS time_after",
    )
