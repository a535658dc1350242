"""A current product catalog maintained incrementally from the stream of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, year

from tillflow.plans.marts import priced_sales
from tillflow.schemas import CLEANED, select_columns
from tillflow.sources import Source
from tillflow.sources.lake import Lake, PartitionedTable
from tillflow.streaming.runner import finish, start_batches
from tillflow.workspace import materialize

_ATTRIBUTES = select_columns(CLEANED, "unit_price", "pizza_name", "pizza_category")

_ENTRY_SCHEMA = {
    "pizza_name_id": "string",
    **_ATTRIBUTES,
    "first_sold": "date",
    "last_sold": "date",
    "ingest_time": "timestamp_ntz",
    "cohort": "int",
}


def _merge_entries(entries: DataFrame) -> DataFrame:
    products = entries.groupBy("pizza_name_id").agg(
        F.min("first_sold").alias("first_sold"),
        F.max("cohort").alias("cohort"),
        F.max(struct("last_sold", "ingest_time", *_ATTRIBUTES)).alias("latest"),
    )
    return products.select("*", "latest.*").select(*_ENTRY_SCHEMA)


class CurrentCatalog:
    """Tracks each product's attributes as of its most recent sale.

    Sales are ordered by order date, then ingest time, so a late-arriving line cannot restore a
    stale price. Entries use only min and max aggregates, so duplicates and arrival order do not
    affect the result.

    The table is partitioned by ``cohort``, the month of a product's first known sale, which is
    fixed at insert time. A batch rewrites only the partitions it changes, so those containing only
    discontinued products are left untouched.
    """

    def __init__(self, lake: Lake):
        self.table = PartitionedTable(lake, "live", "catalog", _ENTRY_SCHEMA)

    def run(self, lines: Source) -> None:
        """Upsert products from the order lines added since the last run."""
        order_date = col("order_date")
        null_cohort = lit(None).cast("int")
        entry_columns = {
            "first_sold": order_date,
            "last_sold": order_date,
            "cohort": null_cohort,
        }
        entries = (
            priced_sales(lines.stream())
            .withColumns(entry_columns)
            .select(*_ENTRY_SCHEMA)
        )
        finish(start_batches(entries, self.table, self._upsert))

    def read(self) -> DataFrame:
        """Return each product's price, name, category, and first and last sale dates."""
        return self.table.read().drop("ingest_time", "cohort")

    def _upsert(self, batch_df: DataFrame, _: int) -> None:
        incoming = materialize(_merge_entries(batch_df))
        existing = materialize(
            self.table.read().join(incoming, "pizza_name_id", "left_semi")
        )
        cohort = coalesce("cohort", year("first_sold") * 100 + F.month("first_sold"))
        merged = _merge_entries(incoming.union(existing)).withColumn("cohort", cohort)
        changed = materialize(merged.subtract(existing))
        # Safe to collect: there is at most one cohort per calendar month.
        if cohorts := [
            month for (month,) in changed.select("cohort").distinct().collect()
        ]:
            unchanged = self.table.read(cohorts).join(
                changed, "pizza_name_id", "left_anti"
            )
            self.table.replace_partitions(changed.union(unchanged), col("cohort"))
