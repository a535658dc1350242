"""Month-partitioned fact table, so late-arriving lines only require rebuilding their own months."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import last_day, lit

from tillflow.functions.dates import as_date, month_start
from tillflow.plans import gold
from tillflow.schemas import FACT
from tillflow.sources.lake import Lake, PartitionedTable


def monthly_fact_table(lake: Lake) -> PartitionedTable:
    """Return the fact table partitioned by order month."""
    return PartitionedTable(lake, "gold", "fact_by_month", FACT)


def overwrite_months(table: PartitionedTable, lines: DataFrame) -> None:
    """Build fact rows from ``lines`` and overwrite the monthly partitions they belong to."""
    table.replace_partitions(gold.fact(lines), month_start("order_date"))


def backfill(
    table: PartitionedTable, new_lines: DataFrame, all_lines: DataFrame
) -> list[date]:
    """Rebuild the months affected by ``new_lines`` from ``all_lines`` and return those months.

    Each partition is overwritten in full rather than appended to, so backfills are idempotent.
    """
    month = month_start("order_date")
    affected = sorted(
        row[0] for row in gold.fact(new_lines).select(month).distinct().collect()
    )
    if affected:
        # The date range can be pushed down to the scan; the month predicate cannot.
        in_range = as_date("order_date").between(
            affected[0], last_day(lit(affected[-1]))
        )
        overwrite_months(table, all_lines.filter(in_range & month.isin(affected)))
    return affected
