"""Tests for the streaming monitor's run log and alerts."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import rows_of
from tillflow.jobs.live import stream_health_monitor
from tillflow.sources.lake import AppendTable
from tillflow.sources.progress import CheckpointProgress
from tillflow.streaming.monitor import Monitor
from tillflow.streaming.runner import Hop, TableFailed, finish, start_append


@pytest.fixture
def tables(lake):
    return [
        AppendTable(lake, "test", name, {"id": "bigint"})
        for name in ("source", "target")
    ]


def read_monitor_log(monitor):
    columns = ("run_no", "rows_read", "backlog_rows", "retained_keys", "alert")
    return rows_of(monitor.table.read().select(*columns))


def test_failure_is_logged_with_backlog_and_reraised(spark, lake, tables):
    monitor = Monitor(lake)
    tables[0].append(spark.range(6).selectExpr("id div 2 AS id"))
    with pytest.raises(TableFailed):
        monitor.drain(
            Hop(*tables, lambda batch_df: batch_df.select("absent"), keys=["id"])
        )
    monitor.drain(Hop(*tables, lambda batch_df: batch_df.distinct(), keys=["id"]))
    assert read_monitor_log(monitor) == [(1, 0, 6, 0, "failed"), (2, 6, 0, 3, None)]


def test_idle_runs_trigger_stall_alert_only_with_backlog(spark, lake, tables):
    # Simulate a stalled source: rows arrive in one table while the stream reads another.
    backlog_table = AppendTable(lake, "test", "unwatched", {"id": "bigint"})
    stalled_source = SimpleNamespace(
        stream=tables[0].stream, unread=backlog_table.unread
    )
    monitor = Monitor(lake, stall_after=2)
    for append_target in (None, None, backlog_table, None, tables[0]):
        if append_target:
            append_target.append(spark.range(1))
        monitor.drain(Hop(stalled_source, tables[1], lambda stream_df: stream_df))
    assert [alert for *_, alert in read_monitor_log(monitor)] == [
        None,
        None,
        None,
        "stalled",
        None,
    ]


def test_rows_read_is_unaffected_by_source_retention(lake, inbox, tables):
    monitor = Monitor(lake)
    for run_no in range(3):
        file_path = inbox.deliver(pa.table({"id": range(10)}))
        monitor.drain(Hop(inbox.source, tables[1], lambda stream_df: stream_df))
        pq.write_table(pa.table({"id": range(10)}).slice(0, 0), file_path)
        assert read_monitor_log(monitor)[-1] == (run_no + 1, 10, 0, 0, None)


def test_rows_read_includes_batches_beyond_progress_history_limit(spark, tables):
    tables[0].append(spark.range(105, numPartitions=105))
    stream_df = spark.readStream.load(
        f"{tables[0].path}/commit-*", schema="id long", maxFilesPerTrigger=1
    )
    (report,) = finish(start_append(stream_df, tables[1]))
    assert report.rows_read == 105
    assert (
        tables[0].unread(CheckpointProgress(spark, tables[1].checkpoint)).count() == 0
    )
    assert (
        CheckpointProgress(spark, tables[1].checkpoint).offsets() == '{"logOffset":104}'
    )


def test_rows_arriving_during_run_count_as_backlog(spark, lake, tables):
    def append_during_batch(batch_df):
        tables[0].append(spark.range(10, 15))
        return batch_df

    monitor = Monitor(lake, max_backlog=4)
    tables[0].append(spark.range(2))
    monitor.drain(Hop(*tables, append_during_batch, keys=["id"]))
    assert read_monitor_log(monitor) == [(1, 2, 5, 2, "behind")]


def test_health_monitor_reports_all_tables_healthy(spark, small_dir):
    log = {
        row.table_name: row for row in stream_health_monitor(spark, small_dir).collect()
    }
    message_count = spark.read.parquet(f"{small_dir}/topic_messages.parquet").count()

    assert len(log) == 9
    assert {(row.alert, row.backlog_rows) for row in log.values()} == {(None, 0)}
    assert all(row.rows_per_second > 0 for row in log.values())
    assert (
        log["pizza_sales"].rows_read
        == log["silver_pizza_cleaned"].rows_read
        == message_count
    )
    assert log["fact_order_item"].rows_read == log["silver_pizza_cleaned"].retained_keys
