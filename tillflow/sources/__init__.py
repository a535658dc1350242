"""Data sources and sinks: CSV exports, message topics, the lake and the warehouse."""

from typing import Protocol

from pyspark.sql import DataFrame

from tillflow.sources.progress import CheckpointProgress


class Source(Protocol):
    """A data source that supports batch and incremental reads."""

    def read(self) -> DataFrame:
        """Read all current rows as a batch."""

    def stream(self) -> DataFrame:
        """Read existing and future rows as a stream."""

    def unread(self, progress: CheckpointProgress) -> DataFrame | None:
        """Return a stream's unprocessed rows without scanning the rest, or None if unsupported."""
