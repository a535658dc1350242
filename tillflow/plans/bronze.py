"""Decoding of messages into raw bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import localtimestamp

from tillflow.functions import ColumnOrName, as_column
from tillflow.schemas import BRONZE
from tillflow.sources.messages import decode


def bronze_rows(
    messages: DataFrame, ingest_time: ColumnOrName | None = None
) -> DataFrame:
    """Decode each message into a raw text row. ``ingest_time`` defaults to the processing time."""
    ingest_ts = localtimestamp() if ingest_time is None else as_column(ingest_time)
    return decode(
        messages.withColumn("ingest_time", ingest_ts), keep=["ingest_time"]
    ).select(*BRONZE)
