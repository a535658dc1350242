"""Publish streaming DataFrames to a topic. Reruns send only new rows."""

from pyspark.sql import DataFrame

from tillflow.sources.exports import parse_export
from tillflow.sources.lake import AppendTable, Lake, Table
from tillflow.sources.messages import encode
from tillflow.sources.plain import open_sink_table
from tillflow.sources.topics import FolderTopic, Topic
from tillflow.streaming.runner import Run, finish, start_append, start_batches


def start_publishing(records: DataFrame, topic: Topic, lake: Lake) -> Run:
    """Start publishing each row of a stream as a message, checkpointing to the lake."""
    messages = encode(records)
    if isinstance(topic, FolderTopic):
        return start_append(topic.stamped(messages), topic.table)
    checkpoint_table = Table(lake, "topics", topic.name, dict(messages.dtypes))
    return start_batches(
        messages, checkpoint_table, lambda batch_df, _: topic.publish(batch_df)
    )


def publish_export(lines: DataFrame, topic: Topic, lake: Lake) -> AppendTable:
    """Publish each well-formed line of a CSV stream and return the table of rejected lines."""
    export = parse_export(lines)
    rejected = open_sink_table(
        lake, "rejected", "export_lines", dict(export.set_aside.dtypes)
    )
    finish(
        start_append(export.set_aside, rejected),
        start_publishing(export.records, topic, lake),
    )
    return rejected
