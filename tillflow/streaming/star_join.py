"""Join a stream of order lines to incrementally loaded dimension tables."""

from pyspark.sql import DataFrame

from tillflow.plans import gold
from tillflow.schemas import ORDER_ITEMS, PRODUCT_ATTRIBUTES
from tillflow.sources import Source
from tillflow.sources.lake import AppendTable, Lake
from tillflow.streaming.layers import GOLD_TABLES
from tillflow.streaming.runner import append_new_keys, finish, start_batches
from tillflow.workspace import cached, run_concurrently


class LookupStar:
    """A star schema built from one stream, with foreign keys looked up in the stored dimensions.

    Each micro-batch appends its new dimension rows before joining to the dimensions. This avoids
    buffering lines in join state and ensures that the fact table never has orphaned foreign keys.
    """

    def __init__(self, lake: Lake):
        *self.dimensions, self.fact = (
            AppendTable(lake, "star", name, columns)
            for name, columns in GOLD_TABLES.items()
        )

    def run(self, source: Source) -> None:
        """Load the typed order lines added since the last run."""
        stream = source.stream().select(
            *{**ORDER_ITEMS, **PRODUCT_ATTRIBUTES}, "ingest_time"
        )
        finish(start_batches(stream, self.fact, self._extend))

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        dim_date, dim_time, dim_pizza = self.dimensions
        dim_loads = [
            (dim_date, gold.date_dimension(batch_df), ["date_id"]),
            (dim_time, gold.time_dimension(batch_df), ["time_id"]),
            (dim_pizza, gold.first_seen_products(batch_df), ["pizza_name_id"]),
        ]
        with cached(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda args: append_new_keys(*args, batch_id),
                dim_loads,
            )
            dim_dfs = (table.read() for table in self.dimensions)
            self.fact.append(
                gold.build_fact_from_dimensions(batch_df, *dim_dfs), batch_id
            )
