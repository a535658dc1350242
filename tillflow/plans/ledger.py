"""Incremental load state for the warehouse loads from a lake."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillflow.operators.dedup import missing_rows
from tillflow.operators.joins import lookup_join
from tillflow.operators.reshape import from_records
from tillflow.schemas import Columns
from tillflow.sources.lake import AppendTable, Lake

_IS_REJECTED = "reject_reason IS NOT NULL"


class LoadLedger:
    """Track processed fact files and the validation result of each row.

    A load writes its validated rows first and commits by writing its file list last, so the rows
    of an interrupted load are revalidated by the next one. ``withdrawn`` holds the facts that
    were accepted and later retracted.
    """

    def __init__(self, lake: Lake, name: str, columns: Columns):
        withdrawn_schema = {**columns, "reject_reason": "string"}
        self.withdrawn = AppendTable(
            lake, "rejected", f"withdrawn_{name}", withdrawn_schema
        )
        validated_schema = {**withdrawn_schema, "retried": "boolean"}
        self._screened = AppendTable(
            lake, "state", f"screened_{name}", validated_schema
        )
        self._files = AppendTable(
            lake, "state", f"loaded_files_{name}", {"path": "string"}
        )
        self._columns = list(columns)
        self._finished = self._files.commits()
        self._number = max(self._screened.commits(), default=-1) + 1

    @property
    def is_blank(self) -> bool:
        """Whether no load has been committed yet."""
        return not self._finished

    def files(self) -> list[str]:
        """Return the paths of the files processed by committed loads."""
        return (
            [] if self.is_blank else [row.path for row in self._files.read().collect()]
        )

    def with_waiting(self, new_facts: DataFrame) -> DataFrame:
        """Union the new facts with those still rejected, flagging the latter as ``retried``.

        Rejected facts are retried because their dimension keys may have arrived since.
        """
        new_facts = new_facts.withColumn("retried", lit(False))
        if self.is_blank:
            return new_facts
        validated = self._screened.read_commits(self._finished)
        rejected, recovered = (
            validated.filter(predicate).select(*self._columns)
            for predicate in (_IS_REJECTED, "retried")
        )
        return new_facts.unionByName(
            missing_rows(rejected, recovered).withColumn("retried", lit(True))
        )

    def record(self, validated: DataFrame) -> DataFrame:
        """Write new or changed validation results, split by status, and return all input facts."""
        is_still_rejected = expr(f"retried AND {_IS_REJECTED}")
        changes = validated.filter(~is_still_rejected)
        self._screened.append(
            changes, self._number, sort_by="date_id", apart=expr(_IS_REJECTED)
        )
        stored = self._screened.read_commits([self._number])
        return stored.union(
            validated.filter(is_still_rejected).select(*stored.columns)
        ).drop("retried")

    def accepted(self) -> DataFrame:
        """Return the facts accepted by committed loads, including those later withdrawn."""
        validated = self._screened.read_commits(self._finished)
        return validated.filter("reject_reason IS NULL").select(*self._columns)

    def withdraw(
        self, key: str, key_values: DataFrame, foreign_keys: Mapping[str, str]
    ) -> None:
        """Quarantine accepted facts matching ``key_values``, skipping those already withdrawn."""
        facts = lookup_join(self.accepted(), key_values, key, "left_semi")
        for fk in foreign_keys:
            withdrawn = self.withdrawn.read().filter(
                f"reject_reason = 'conflicting_{fk}'"
            )
            facts = lookup_join(facts, withdrawn.select(fk).distinct(), fk, "left_anti")
        self.withdrawn.append(
            facts.withColumn("reject_reason", lit(f"conflicting_{key}"))
        )

    def finish(self, files: Sequence[str]) -> None:
        """Commit this load by marking its files as processed."""
        records = [{"path": file} for file in files]
        self._files.append(
            from_records(self._files.lake.spark, records, self._files.columns),
            self._number,
        )
