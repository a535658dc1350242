"""Message topics. Both types accept ``payload`` rows and return them with their ``msg_time``."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, localtimestamp

from tillflow.sources.lake import Lake
from tillflow.sources.plain import open_sink_table
from tillflow.sources.progress import CheckpointProgress

SALES_TOPIC = "pizza_sales"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str = SALES_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka reader options, with ``options`` overriding the defaults.

        By default, reads start at the earliest offsets and tolerate data loss. Offset ranges are
        split so that a topic with few partitions still uses every core.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish the payloads without a key. Silver removes duplicates caused by task retries."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select(col("payload").alias("value")).write.save(
            format="kafka", **options
        )

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.reader_options())
        )

    def stream(self) -> DataFrame:
        """Read the topic as a stream."""
        records = self.spark.readStream.load(format="kafka", **self.reader_options())
        return from_kafka_records(records)

    def unread(self, progress: CheckpointProgress) -> DataFrame:
        """Read the messages starting at a stream's checkpointed offsets."""
        offset_options = (
            {"startingOffsets": offsets} if (offsets := progress.offsets()) else {}
        )
        return replace(self, options={**self.options, **offset_options}).read()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema used by the jobs."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        col("timestamp").cast("timestamp_ntz").alias("msg_time"),
        col("value").alias("payload"),
    )


class FolderTopic:
    """A topic backed by a folder in the lake, for deployments without a broker."""

    def __init__(self, lake: Lake, name: str = SALES_TOPIC):
        columns = {"msg_time": "timestamp_ntz", "payload": "binary"}
        self.table = open_sink_table(lake, "topics", name, columns)

    @staticmethod
    def stamped(messages: DataFrame) -> DataFrame:
        """Add the current time as ``msg_time`` to match the topic table's schema."""
        return messages.withColumn("msg_time", localtimestamp())

    def publish(self, messages: DataFrame) -> None:
        """Append the payloads atomically."""
        self.table.append(self.stamped(messages))

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.table.read()

    def stream(self) -> DataFrame:
        """Read the topic as a stream."""
        return self.table.stream()

    def unread(self, progress: CheckpointProgress) -> DataFrame | None:
        """Read the messages that a stream has not finished processing."""
        return self.table.unread(progress)


Topic = KafkaTopic | FolderTopic
