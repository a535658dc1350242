"""Estimate the most frequent values in a stream using a fixed-size summary.

Uses the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, lit

from tillflow.functions import measures
from tillflow.operators.ranking import top_k
from tillflow.sources import Source
from tillflow.sources.lake import Lake, SnapshotTable
from tillflow.streaming.runner import finish, start_batches
from tillflow.workspace import cached


class HeavyHitters:
    """Tracks frequent non-null values of a string column using at most ``counters`` counters.

    After N rows, a counter underestimates its value's true count by at most ``N / (counters + 1)``.
    N is stored in the single summary row whose ``value`` is null.
    """

    def __init__(self, lake: Lake, column: str, counters: int = 1000):
        columns = {"value": "string", "count": "bigint"}
        self.summary = SnapshotTable(lake, "state", f"frequent_{column}", columns)
        self._column = column
        self._counters = counters

    def run(self, source: Source) -> None:
        """Update the summary with the rows added since the last run."""
        values = source.stream().select(col(self._column).alias("value")).dropna()
        finish(start_batches(values, self.summary, self._merge))

    def above(self, min_share: float) -> DataFrame:
        """Return each ``value`` that may reach ``min_share`` of rows, with its estimated ``count``."""
        error_bound = 1 / (self._counters + 1)
        if min_share <= error_bound:
            raise ValueError(
                f"{self._counters} counters cannot find all values of share {min_share}"
            )
        summary = self.summary.read()
        total_count = summary.filter("value IS NULL").select("count").scalar()
        return summary.dropna().filter(
            col("count") >= total_count * (min_share - error_bound)
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self.summary.read(before=batch_id)
        with cached(batch_df.groupBy("value").count()) as counts:
            total = counts.agg(
                lit(None).alias("value"), measures.total("count").alias("count")
            )
            grouped = previous.union(counts).union(total).groupBy("value")
            # N is at least as large as any counter, so the total row always ranks first.
            ranked = top_k(
                grouped.agg(F.sum("count").alias("count")),
                self._counters + 2,
                [desc("count"), asc_nulls_first("value")],
            )
            decrement = f"coalesce(max(IF(place = {self._counters + 2}, count, NULL)) OVER (), 0)"
            adjusted = ranked.selectExpr(
                "value", f"count - IF(value IS NULL, 0, {decrement}) AS count"
            )
            self.summary.replace(adjusted.filter("count > 0"), batch_id)
