"""Live tables give the same results regardless of micro-batch boundaries, crashes and replays."""

import json
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from tests.odd_tables import TABLES, make_table
from tests.support import (
    Inbox,
    assert_matches,
    rows_of,
    run_sql,
    stop_after_commit,
    split_into_thirds,
)
from tillflow.jobs import live, live_sql, sql_fragments
from tillflow.jobs.inputs import STORED_STAR_TABLES
from tillflow.streaming import rollups
from tillflow.streaming.catalog import CurrentCatalog
from tillflow.streaming.heavy_hitters import HeavyHitters
from tillflow.streaming.hourly import HourlyRevenue
from tillflow.streaming.late_join import LateDimensionJoin
from tillflow.streaming.quarantine import MessageValidator
from tillflow.streaming.retries import RetryDeduplicator
from tillflow.streaming.runner import TableFailed
from tillflow.streaming.star_join import LookupStar
from tillflow.streaming.tickets import KitchenTickets

LINES = TABLES["order_lines"]
MESSAGES = TABLES["topic_messages"]
NOON = datetime(2025, 7, 1, 12)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def feed(inbox, lake, monkeypatch):
    """Run a job on a table in three batches, injecting one crash after a commit in the second."""

    def run_in_batches(job, table, stop_at):
        for batch_index, batch in enumerate(split_into_thirds(table)):
            inbox.deliver(batch)
            if batch_index == 1:
                crash = stop_after_commit(monkeypatch, f"{lake.root}/{stop_at}")
                with crash, pytest.raises(TableFailed):
                    job.run(inbox.source)
            job.run(inbox.source)
        job.run(inbox.source)
        return job

    return run_in_batches


def messages(*events):
    """Build a batch of messages from (order ID, seconds after noon) pairs."""
    rows = (
        {
            "payload": json.dumps({"order_id": order_id}),
            "msg_time": NOON + timedelta(seconds=secs),
        }
        for order_id, secs in events
    )
    return make_table("topic_messages", *rows)


def test_hourly_revenue(feed, lake, odd_dir):
    job = feed(HourlyRevenue(lake), LINES, "live/hourly_revenue")
    expected = run_sql(odd_dir, live_sql.STREAM_HOURLY_REVENUE)
    assert_matches(job.table.read(), expected)
    assert job.late_lines.read().count() == sum(expected["late_lines"].to_pylist()) > 0


def test_daily_channel_kpis(feed, lake, odd_dir):
    job = feed(rollups.DailyChannelKpis(lake), LINES, "state/daily_channel_kpis")
    expected = run_sql(odd_dir, live_sql.STREAM_DAILY_KPI_UPSERT)
    assert_matches(job.table.read().drop("line_count"), expected)


def test_weekly_best_sellers(feed, lake, odd_dir):
    job = feed(rollups.WeeklyBestSellers(lake), LINES, "live/weekly_best_sellers")
    assert_matches(job.table.read(), run_sql(odd_dir, live_sql.STREAM_BEST_SELLERS))


def test_sliding_order_rate(feed, lake, odd_dir):
    job = feed(rollups.SlidingOrderRate(lake), MESSAGES, "state/sliding_order_rate")
    expected = run_sql(odd_dir, live_sql.STREAM_SLIDING_ORDER_RATE)
    assert_matches(job.table.read().drop("window_date"), expected)


def test_current_catalog(feed, lake, odd_dir):
    job = feed(CurrentCatalog(lake), LINES, "live/catalog")
    assert_matches(job.read(), run_sql(odd_dir, live_sql.CATALOG_UPSERT))


def test_lookup_star(feed, lake, odd_dir):
    job = feed(LookupStar(lake), LINES.sort_by("order_date"), "star/dim_date")
    assert_matches(job.fact.read(), run_sql(odd_dir, live_sql.STREAM_STAR_JOIN))


def test_each_message_is_accepted_or_quarantined_once(feed, lake, odd_dir):
    validator = feed(MessageValidator(lake), MESSAGES, "rejected/messages")
    accepted_df = validator.accepted.read()
    quarantined_df = validator.quarantine.read()
    key_columns = ["msg_partition", "msg_offset"]

    expected = run_sql(odd_dir, live_sql.MESSAGE_QUARANTINE)
    assert_matches(quarantined_df.select(*expected.column_names), expected)
    all_keys_df = accepted_df.select(*key_columns).union(
        quarantined_df.select(*key_columns)
    )
    assert rows_of(all_keys_df) == rows_of(MESSAGES.select(key_columns))
    assert set(rows_of(quarantined_df.select(*MESSAGES.column_names))) <= set(
        rows_of(MESSAGES)
    )


@pytest.mark.parametrize("stop_at", ["state/open_ticket_lines", "live/tickets"])
def test_kitchen_tickets(feed, lake, odd_dir, stop_at):
    job = feed(KitchenTickets(lake), MESSAGES.sort_by("msg_time"), stop_at)
    assert_matches(
        job.read().drop("is_open"), run_sql(odd_dir, live_sql.STREAM_ORDER_ASSEMBLY)
    )


def test_ticket_session_gap_is_exactly_five_minutes(lake, inbox):
    tickets = KitchenTickets(lake)
    for batch in ([("a", 0), ("b", 300)], [("a", 300)], [("a", 601)]):
        inbox.deliver(messages(*batch))
        tickets.run(inbox.source)
    summary_df = tickets.read().select("order_id", "message_count", "is_open")
    assert rows_of(summary_df) == [("a", 1, True), ("a", 2, False), ("b", 1, False)]
    assert tickets.open_lines.read().count() == 1


def test_retries_are_deduplicated_until_state_expires_after_one_hour(lake, inbox):
    job = RetryDeduplicator(lake)
    batches = [
        [("a", 5), ("a", 0), ("b", 3599)],
        [("a", 3599), ("c", 3601)],
        [("a", 3602), ("b", 3602), ("very late", -90_000)],
    ]
    for batch in batches:
        inbox.deliver(messages(*batch))
        job.run(inbox.source)

    output_rows = rows_of(job.passed.read().select("order_id", "msg_time"))
    assert [
        (order_id, (ts - NOON).total_seconds()) for order_id, ts in output_rows
    ] == [
        ("a", 0),
        ("a", 3602),
        ("b", 3599),
        ("c", 3601),
        ("very late", -90_000),
    ]
    assert rows_of(job.remembered.read().select("order_id")) == [("a",), ("b",), ("c",)]


@pytest.mark.parametrize("data_dir", ["odd", "small"], indirect=True)
def test_retry_dedup_emits_every_line_with_bounded_duplicates(spark, data_dir):
    max_counts_sql = f"""
        SELECT order_id, pizza_id, 1 + count(*) FILTER (msg_time >= since + INTERVAL 60 MINUTES)
        FROM (SELECT *, min(msg_time) OVER (PARTITION BY order_id, pizza_id) AS since
              FROM {sql_fragments.MESSAGES} WHERE order_id IS NOT NULL)
        GROUP BY 1, 2"""
    output_rows = rows_of(live.stream_dedup_bounded_state(spark, data_dir))
    for actual, bound in zip(
        output_rows, rows_of(run_sql(data_dir, max_counts_sql)), strict=True
    ):
        assert actual[:2] == bound[:2] and 1 <= actual[2] <= bound[2]


def test_facts_are_buffered_until_dimension_rows_arrive(
    spark, lake, odd_dir, tmp_path, monkeypatch
):
    inboxes = {name: Inbox(spark, tmp_path / name) for name in STORED_STAR_TABLES}
    batches = {name: split_into_thirds(TABLES[name]) for name in STORED_STAR_TABLES}
    sources = [inbox.source for inbox in inboxes.values()]
    for name, inbox in inboxes.items():
        inbox.deliver(make_table(name))
    *dimensions, fact = STORED_STAR_TABLES
    join = LateDimensionJoin(lake)

    for table_names in ([fact], dimensions, STORED_STAR_TABLES, [fact], dimensions):
        for name in table_names:
            inboxes[name].deliver(batches[name].pop())
        if table_names is STORED_STAR_TABLES:
            crash = stop_after_commit(monkeypatch, f"{lake.root}/state/seen_facts")
            with crash, pytest.raises(TableFailed):
                join.run(*sources)
        join.run(*sources)
    assert_matches(
        join.table.read(), run_sql(odd_dir, live_sql.STREAM_LATE_DIMENSION_JOIN)
    )


def test_heavy_hitters_meet_error_bound_with_fixed_size_summary(feed, lake):
    values = []
    for i in range(3000):
        values += [f"special {i // 3}", "steady" if i % 2 else None]
        values += ["early"] * (i < 700) + ["late"] * (i > 2500)
    job = HeavyHitters(lake, "code", counters=19)
    feed(job, pa.table({"code": values}), "state/frequent_code")

    exact = Counter(filter(None, values))
    summary = dict(rows_of(job.summary.read()))
    assert summary.pop(None) == exact.total()
    assert len(summary) <= 19
    assert all(
        0 <= n - summary.get(value, 0) <= exact.total() / 20
        for value, n in exact.items()
    )
    assert [value for value, _ in rows_of(job.above(0.08))] == [
        "early",
        "late",
        "steady",
    ]
    with pytest.raises(ValueError, match="cannot find"):
        job.above(0.05)
