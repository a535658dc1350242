"""The latest version of every order line, maintained by upserting corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillflow.operators.dedup import missing_rows
from tillflow.plans.silver import cast_numeric_fields
from tillflow.schemas import CLEANED, LINE_KEY, select_columns
from tillflow.sources.lake import AppendTable, Lake, PartitionedTable, SnapshotTable

# The latest version of a line is the maximum by these columns. Nulls sort first.
VERSION_ORDER = ("ingest_time", "quantity", "total_price")

# Target rows per order id range (a "run"), and the minimum number of ranges in the initial load.
ROWS_PER_RUN, MIN_RUNS = 5_000_000, 32

COLUMNS = {
    **select_columns(CLEANED, *LINE_KEY, "quantity", "total_price", "ingest_time"),
    "merge_action": "string",
}


def latest_versions(lines: DataFrame) -> DataFrame:
    """Return the latest version for each line key, as defined by ``VERSION_ORDER``."""
    latest = F.max(struct(*VERSION_ORDER)).alias("latest")
    return lines.groupBy(*LINE_KEY).agg(latest).select(*LINE_KEY, "latest.*")


def upsert_lines(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming lines into the existing rows using one aggregation instead of a join.

    ``merge_action`` describes each row relative to the initial load: ``kept``, ``updated`` or
    ``inserted``. Existing rows win ties, so the merge is idempotent.
    """
    # Incoming rows have a null merge_action, which sorts below the existing row's value.
    versions = existing.unionByName(incoming, allowMissingColumns=True)
    merged = versions.groupBy(*LINE_KEY).agg(
        F.max(struct(*VERSION_ORDER, "merge_action")).alias("latest"),
        F.max("merge_action").alias("stored_as"),
    )
    action = when(col("stored_as").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return (
        merged.select(*LINE_KEY, "latest.*", "stored_as")
        .withColumn("merge_action", coalesce("merge_action", action))
        .select(*COLUMNS)
    )


class LineHistory:
    """A table with one row per (``order_id``, ``pizza_id``).

    Ranges of consecutive order ids are assigned round-robin to ``num_buckets`` partitions. The
    range size is derived from the ids in the initial load and then fixed; ``num_buckets`` must not
    change either. New and corrected lines belong to recent orders, so a merge rewrites few
    partitions. Scattered ids touch more partitions, but never more than ``num_buckets``.
    """

    def __init__(self, lake: Lake, num_buckets: int = 4096):
        self.table = PartitionedTable(lake, "silver", "line_history", COLUMNS)
        self._layout = SnapshotTable(
            lake, "state", "line_history_layout", {"run_length": "bigint"}
        )
        self._buckets = num_buckets

    def store(self, lines: DataFrame) -> None:
        """Initialise the empty table from typed lines, which may contain duplicate keys."""
        if self.table.commits():
            raise ValueError(f"{self.table.path} already holds a history")
        keyed = self._with_full_key(lines, {}, "typed_lines")
        # Estimate the id span as twice the interquartile range, which is robust to outliers.
        quartiles = percentile_approx(col("order_id").cast("double"), [0.25, 0.75], 100)
        num_runs = greatest(count("*") / ROWS_PER_RUN, lit(MIN_RUNS))
        run_length = greatest(
            ceil(2 * (quartiles[1] - quartiles[0]) / num_runs), lit(1)
        )
        self._layout.replace(keyed.agg(run_length.alias("run_length")))
        history = latest_versions(keyed).withColumn("merge_action", lit("kept"))
        self.table.replace_partitions(history, self._bucket())

    def merge(self, bronze: DataFrame) -> None:
        """Upsert raw lines. Readers see the previous snapshot until the merge commits."""
        if not self.table.commits():
            raise ValueError(f"{self.table.path} holds no history to merge into")
        incoming = self._with_full_key(bronze, cast_numeric_fields(), "bronze_lines")
        bucket = self._bucket()
        affected_buckets = [
            row[0] for row in incoming.select(bucket).distinct().collect()
        ]
        self.table.replace_partitions(
            upsert_lines(self.table.read(affected_buckets), incoming), bucket
        )

    def _bucket(self) -> Column:
        (run_length,) = self._layout.read().first()
        return expr(
            f"pmod(order_id div {run_length} - int(order_id < 0), {self._buckets})"
        )

    def _with_full_key(
        self, lines: DataFrame, casts: dict[str, Column], source: str
    ) -> DataFrame:
        """Apply ``casts`` and return the lines with both key columns non-null.

        The other lines are quarantined in their original form, unless already quarantined.
        """
        order_id, pizza_id = (casts.get(name, col(name)) for name in LINE_KEY)
        quarantine = AppendTable(
            self.table.lake, "rejected", f"keyless_{source}", dict(lines.dtypes)
        )
        invalid = lines.filter(order_id.isNull() | pizza_id.isNull())
        quarantine.append(
            missing_rows(invalid, quarantine.read())
            if quarantine.commits()
            else invalid
        )
        versions = lines.withColumns(casts).select(*LINE_KEY, *VERSION_ORDER)
        return versions.dropna(subset=list(LINE_KEY))
