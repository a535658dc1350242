"""Read the progress of a single-source stream from its checkpoint."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillflow.filesystem import Folder


@dataclass(frozen=True)
class CheckpointProgress:
    """A stream's committed micro-batches, as recorded in ``checkpoint``."""

    spark: SparkSession
    checkpoint: str

    def _last_batch(self) -> int | None:
        commit_files = Folder(self.spark, self.checkpoint).names("commits")
        return max(map(int, filter(str.isdigit, commit_files)), default=None)

    def files(self) -> list[str]:
        """Return the paths that a file source has processed in committed batches."""
        if (last_batch_id := self._last_batch()) is None:
            return []
        entries = self.spark.read.json(
            f"{self.checkpoint}/sources/0", "path string, batchId long"
        )
        return [
            row.path for row in entries.filter(f"batchId <= {last_batch_id}").collect()
        ]

    def offsets(self) -> str | None:
        """Return the last committed offsets as source-specific JSON, or None before any commit."""
        if (last_batch_id := self._last_batch()) is None:
            return None
        entry = self.spark.read.text(
            f"{self.checkpoint}/offsets/{last_batch_id}", wholetext=True
        ).first()
        return entry.value.splitlines()[-1]
