"""Helpers to start and await streaming queries that write to lake tables."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.operators.dedup import without_known_keys
from tillflow.operators.pruning import covering_range_filter
from tillflow.sources import Source
from tillflow.sources.formats import is_file_format
from tillflow.sources.lake import AppendTable, Table
from tillflow.workspace import materialize, own_scratch

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# Spark retains progress for only the last 100 batches, so poll while the query runs.
_POLL_SECONDS = 1


@dataclass(frozen=True)
class RunReport:
    """Metrics for one run of a table's streaming query. ``error`` is None on success."""

    table: Table
    rows_read: int
    seconds: float
    error: StreamingQueryException | None


class TableFailed(RuntimeError):
    """Raised when a table's streaming query fails. A rerun resumes from its checkpoint."""

    def __init__(self, table: Table):
        super().__init__(f"writing {table.layer}/{table.name} failed")
        self.table = table


@dataclass(frozen=True)
class Run:
    """A started streaming query that terminates once the available input is processed."""

    table: Table
    query: StreamingQuery

    def wait(self) -> RunReport:
        """Block until the query terminates and return its report, even if it failed."""
        error, terminated, batch_metrics = None, False, set()
        while not terminated:
            try:
                terminated = self.query.awaitTermination(_POLL_SECONDS)
            except StreamingQueryException as exc:
                error, terminated = exc, True
            recent_progress = self.query.recentProgress
            batch_metrics |= {
                (p.batchId, p.numInputRows, p.batchDuration) for p in recent_progress
            }
        rows = sum(input_rows for _, input_rows, _ in batch_metrics)
        seconds = sum(duration_ms for *_, duration_ms in batch_metrics) / 1000
        log.info(
            "%s/%s: read %d rows in %.1f s",
            self.table.layer,
            self.table.name,
            rows,
            seconds,
        )
        return RunReport(self.table, rows, seconds, error)


def raise_on_failure(reports: Sequence[RunReport]) -> None:
    """Raise ``TableFailed`` for the first run that failed."""
    for report in reports:
        if report.error is not None:
            raise TableFailed(report.table) from report.error


def finish(*runs: Run) -> list[RunReport]:
    """Wait for all runs and return their reports. Raises ``TableFailed`` if any failed."""
    with ThreadPoolExecutor(len(runs) or 1) as pool:
        reports = list(pool.map(Run.wait, runs))
    raise_on_failure(reports)
    return reports


def _configure_writer(writer: DataStreamWriter, table: Table) -> DataStreamWriter:
    table.check_resumable()
    return writer.option("checkpointLocation", table.checkpoint).trigger(
        availableNow=True
    )


def start_append(stream: DataFrame, table: AppendTable) -> Run:
    """Append a stream to a table through its format's exactly-once sink.

    Raises ``ValueError`` if that format is not installed.
    """
    is_file_format(stream.sparkSession, table.lake.format)
    writer = table.shaped(stream).writeStream.format(table.lake.format)
    return Run(table, _configure_writer(writer, table).start(table.path))


def start_batches(stream: DataFrame, table: Table, handler: BatchHandler) -> Run:
    """Call ``handler`` with each micro-batch and its batch ID, using the table's checkpoint.

    An interrupted batch is replayed on restart, so the handler must commit under the batch ID and
    read only earlier commits. Any data it materializes is deleted after each batch.
    """
    writer = stream.writeStream.foreachBatch(own_scratch()(handler))
    return Run(table, _configure_writer(writer, table).start())


def append_new_keys(
    table: AppendTable,
    df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    existing_keys: DataFrame | None = None,
    serial: str = "",
) -> None:
    """Append rows whose key is not in an earlier commit. ``df`` must have one row per key.

    Deduplicating against the table itself needs no state store and never expires keys. Unlike a
    streaming ``dropDuplicates``, it also lets the caller choose which row to keep for each key
    before the shuffle. ``existing_keys`` restricts deduplication to a subset of the earlier keys.

    ``serial`` names an integer column that is determined by the key and mostly increases over time,
    such as an order number. Files are sorted by it, and only ranges that overlap ``df`` are read.
    """
    previous_commits = table.commits(before=batch_id)
    if not previous_commits:
        table.append(df, batch_id, sort_by=serial)
        return
    df = materialize(df)
    if existing_keys is None:
        existing_keys = table.read_commits(previous_commits)
    if serial:
        existing_keys = existing_keys.filter(
            covering_range_filter(df, serial, block_bits=6)
        )
    table.append(without_known_keys(df, existing_keys, keys), batch_id, sort_by=serial)


@dataclass(frozen=True)
class Hop:
    """An incremental load from a source into an append-only table.

    ``build`` transforms source rows into table rows. If ``keys`` is set, it must return one row per
    key, and only the first occurrence of each key is stored. ``reads`` lists the source columns
    that ``build`` needs, since Spark cannot push column pruning into a micro-batch's scan.
    ``serial`` is passed to ``append_new_keys``. If the lake does not support commits, ``build``
    receives the streaming DataFrame and Spark's state store tracks the keys.
    """

    source: Source
    table: AppendTable
    build: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ()
    reads: Sequence[str] = ("*",)
    serial: str = ""

    def start(self) -> Run:
        """Start processing the source rows added since the last run."""
        stream = self.source.stream().select(*self.reads)
        if not self.keys or not self.table.lake.takes_commits:
            return start_append(self.build(stream), self.table)
        return start_batches(stream, self.table, self._append_first_seen)

    def _append_first_seen(self, batch_df: DataFrame, batch_id: int) -> None:
        append_new_keys(
            self.table, self.build(batch_df), self.keys, batch_id, serial=self.serial
        )


# Callable that the layers use to run their hops: ``drain`` or a monitor's ``drain`` method.
HopRunner = Callable[..., list[RunReport]]


def drain(*hops: Hop) -> list[RunReport]:
    """Run independent hops concurrently until all available input is processed."""
    return finish(*[hop.start() for hop in hops])
