"""A log of every stream run, with alerts for tables that fail, stall or fall behind."""

import logging
from datetime import datetime, timezone

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillflow.operators.reshape import from_records
from tillflow.sources.lake import AppendTable, Lake
from tillflow.sources.progress import CheckpointProgress
from tillflow.streaming.runner import Hop, RunReport, raise_on_failure
from tillflow.workspace import run_concurrently

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = {
    "layer": "string",
    "table_name": "string",
    "run_no": "int",
    "finished_at": "timestamp_ntz",
    "seconds": "double",
    "rows_read": "bigint",
    "rows_per_second": "double",
    "rows_processed": "bigint",
    "backlog_rows": "bigint",
    "retained_keys": "bigint",
    "idle_runs": "int",
    "alert": "string",
    "error": "string",
}

_INITIAL_RUN_STATE = Row(run_no=0, rows_processed=0, idle_runs=0)


class Monitor:
    """Runs hops and records health metrics. Pass ``drain`` as the ``run`` argument of any layer.

    The log has one row per run and table; ``finished_at`` is UTC. ``rows_read`` comes from the
    stream's progress metrics. The backlog is the number of rows past the checkpoint after the run,
    and only those source rows are scanned; it is null if the source cannot report it. Alerts:

    * ``failed``: the stream raised an error, which is also propagated to the caller.
    * ``stalled``: ``stall_after`` consecutive runs read no rows despite a backlog.
    * ``behind``: the backlog exceeded ``max_backlog`` rows after the run.
    """

    def __init__(self, lake: Lake, stall_after: int = 3, max_backlog: int = 1_000_000):
        self.table = AppendTable(lake, "operations", "stream_runs", RUN_LOG_SCHEMA)
        self._stall_after = stall_after
        self._max_backlog = max_backlog

    def drain(self, *hops: Hop) -> list[RunReport]:
        """Run the hops concurrently on all available input and log the outcome of each."""
        spark = self.table.lake.spark
        latest_entries = self._latest_entries()

        def run_hop(hop: Hop) -> tuple[RunReport, dict]:
            report = hop.start().wait()
            last_run = latest_entries.get(
                (hop.table.layer, hop.table.name), _INITIAL_RUN_STATE
            )
            return report, self._entry(hop, report, last_run)

        results = run_concurrently(spark, run_hop, hops)
        if results:
            self.table.append(
                from_records(spark, [entry for _, entry in results], RUN_LOG_SCHEMA)
            )
        reports = [report for report, _ in results]
        raise_on_failure(reports)
        return reports

    def _latest_entries(self) -> dict[tuple[str, str], Row]:
        latest = F.max(struct("run_no", "rows_processed", "idle_runs"))
        per_table = self.table.read().groupBy("layer", "table_name").agg(latest)
        return {(layer, name): entry for layer, name, entry in per_table.collect()}

    def _entry(self, hop: Hop, report: RunReport, last_run: Row) -> dict:
        unread_df = hop.source.unread(
            CheckpointProgress(self.table.lake.spark, hop.table.checkpoint)
        )
        rows_read = report.rows_read
        backlog = None if unread_df is None else unread_df.count()
        entry = {
            "layer": hop.table.layer,
            "table_name": hop.table.name,
            "run_no": last_run.run_no + 1,
            "finished_at": datetime.now(timezone.utc).replace(tzinfo=None).isoformat(),
            "seconds": report.seconds,
            "rows_read": rows_read,
            "rows_per_second": rows_read / report.seconds if report.seconds else None,
            "rows_processed": last_run.rows_processed + rows_read,
            "backlog_rows": backlog,
            "retained_keys": hop.table.read().count() if hop.keys else 0,
            "idle_runs": last_run.idle_runs + 1 if backlog and not rows_read else 0,
            "error": str(report.error).partition("\n")[0] if report.error else None,
        }
        alert = self._alert(entry)
        if alert:
            log.warning("%s/%s: %s", hop.table.layer, hop.table.name, alert)
        return {**entry, "alert": alert}

    def _alert(self, entry: dict) -> str | None:
        if entry["error"] is not None:
            return "failed"
        if entry["idle_runs"] >= self._stall_after:
            return "stalled"
        if (entry["backlog_rows"] or 0) > self._max_backlog:
            return "behind"
        return None
