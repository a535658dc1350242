"""Join a stream of facts to late-arriving dimensions."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillflow.operators.joins import lookup_join
from tillflow.operators.pruning import covering_range_filter
from tillflow.operators.reshape import stack_tables
from tillflow.schemas import FACT, select_columns
from tillflow.sources import Source
from tillflow.sources.lake import AppendTable, Lake
from tillflow.streaming.runner import append_new_keys, finish, start_batches
from tillflow.workspace import cached, run_concurrently

# Each dimension's join key and the attribute it adds to a fact.
DIMENSION_LABELS = {
    "dim_date": ("date_id", "weekday_name"),
    "dim_time": ("time_id", "timeslot"),
    "dim_pizza": ("pizza_sk", "pizza_name_id"),
}

_KEY_COLUMNS = {key: "bigint" for key, _ in DIMENSION_LABELS.values()}
_LABEL_COLUMNS = {label: "string" for _, label in DIMENSION_LABELS.values()}
_MEASURE_COLUMNS = select_columns(FACT, "quantity", "total_price")


def _read_with_new_flag(table: AppendTable, batch_id: int, flag_col: str) -> DataFrame:
    """Read rows through commit ``batch_id``, flagging that commit's rows in ``flag_col``."""
    existing = table.read_commits(table.commits(before=batch_id)).withColumn(
        flag_col, lit(False)
    )
    return existing.union(
        table.read_commits([batch_id]).withColumn(flag_col, lit(True))
    )


class LateDimensionJoin:
    """An inner join of four streams that may arrive in any order, with unbounded lateness.

    Facts and distinct (key, label) pairs are stored in state tables. Each micro-batch emits exactly
    the joined rows in which the fact or one of the pairs is new. Spark's stream-stream join would
    store each fact three times and skew all facts for a best seller into one state partition.
    """

    def __init__(self, lake: Lake):
        columns = {**_KEY_COLUMNS, **_LABEL_COLUMNS, **_MEASURE_COLUMNS}
        self.table = AppendTable(lake, "live", "labelled_facts", columns)
        self._facts = AppendTable(
            lake, "state", "seen_facts", {**_KEY_COLUMNS, **_MEASURE_COLUMNS}
        )
        self._pairs = {
            name: AppendTable(
                lake, "state", f"seen_{name}", {key: "bigint", label: "string"}
            )
            for name, (key, label) in DIMENSION_LABELS.items()
        }

    def run(
        self, dim_date: Source, dim_time: Source, dim_pizza: Source, facts: Source
    ) -> None:
        """Join the rows added to the four sources since the last run."""
        streams = {
            name: source.stream().select(key, label).dropna(subset=key)
            for source, (name, (key, label)) in zip(
                (dim_date, dim_time, dim_pizza), DIMENSION_LABELS.items()
            )
        }
        streams["fact"] = (
            facts.stream()
            .select(*self._facts.columns)
            .dropna(subset=list(_KEY_COLUMNS))
        )
        finish(start_batches(stack_tables("origin", streams), self.table, self._join))

    def _remember(self, batch_df: DataFrame, origin: str, batch_id: int) -> None:
        df = batch_df.filter(col("origin") == origin)
        if origin in DIMENSION_LABELS:
            pairs = df.select(*DIMENSION_LABELS[origin]).distinct()
            append_new_keys(
                self._pairs[origin], pairs, DIMENSION_LABELS[origin], batch_id
            )
        else:
            self._facts.append(df, batch_id, sort_by="date_id")

    def _facts_with_new_pairs(self, batch_id: int) -> DataFrame:
        """Return earlier facts that match a new (key, label) pair, pruning the scan by key range."""
        facts = self._facts.read_commits(
            prior_commits := self._facts.commits(before=batch_id)
        )
        if not prior_commits:
            return facts
        changed_keys = {
            key: self._pairs[name].read_commits([batch_id]).select(key).distinct()
            for name, (key, _) in DIMENSION_LABELS.items()
        }
        facts = facts.filter(
            reduce(
                or_,
                (
                    covering_range_filter(keys_df, key)
                    for key, keys_df in changed_keys.items()
                ),
            )
        )
        for key, keys_df in changed_keys.items():
            facts = lookup_join(
                facts, keys_df.withColumn(f"gained_{key}", lit(True)), key, "left"
            )
        has_new_pair = " OR ".join(f"gained_{key}" for key in changed_keys)
        return facts.filter(has_new_pair).select(*self._facts.columns)

    def _join(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            origins = [*DIMENSION_LABELS, "fact"]
            run_concurrently(
                batch_df.sparkSession,
                lambda origin: self._remember(batch_df, origin, batch_id),
                origins,
            )

        prior_facts = self._facts_with_new_pairs(batch_id).withColumn(
            "new_fact", lit(False)
        )
        joined = prior_facts.union(
            self._facts.read_commits([batch_id]).withColumn("new_fact", lit(True))
        )
        for name, (key, _) in DIMENSION_LABELS.items():
            joined = lookup_join(
                joined,
                _read_with_new_flag(self._pairs[name], batch_id, f"new_{name}"),
                key,
            )
        self.table.append(
            joined.filter(" OR ".join(f"new_{origin}" for origin in origins)), batch_id
        )
